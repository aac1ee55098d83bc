-- Each side's measures over its team's earlier games in the same role.
-- uses: game_sides
SELECT *,
       avg(pts) OVER five AS pts_last5, avg(reb) OVER five AS reb_last5,
       avg(off_rating) OVER ten AS off_last10, avg(def_rating) OVER ten AS def_last10,
       avg(home_win) OVER five AS win_last5, avg(home_win) OVER ten AS win_last10,
       CASE WHEN count(efg) OVER ten = 10 THEN avg(efg) OVER ten END AS efg_last10,
       CASE WHEN count(tov) OVER ten = 10 THEN avg(tov) OVER ten END AS tov_last10,
       CASE WHEN count(reb) OVER ten = 10 THEN avg(reb) OVER ten END AS reb_last10,
       (game_date - lag(game_date) OVER rest_order)::INT AS rest_days,
       nth + 1 - greatest(min(nth) OVER week, 2) AS games_last7
FROM (SELECT *, row_number() OVER (PARTITION BY team_id, side ORDER BY seq) AS nth FROM game_sides)
WINDOW five AS (PARTITION BY team_id, side ORDER BY seq ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
       ten AS (PARTITION BY team_id, side ORDER BY seq ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
       week AS (PARTITION BY team_id, side ORDER BY game_date RANGE INTERVAL 6 DAYS PRECEDING),
       rest_order AS (PARTITION BY team_id, side
                      ORDER BY CASE WHEN side = 'away' THEN opponent_id END, seq)
