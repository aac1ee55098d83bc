-- uses: ordered_games, game_sides, usable_ratings
WITH played AS (
    SELECT s.* EXCLUDE (off_rating, def_rating, net_rating, pace),
           r.off_rating, r.def_rating, r.net_rating, r.pace
    FROM game_sides s
    LEFT JOIN usable_ratings r
      ON r.team_id = s.team_id AND r.season = (s.season[:4]::INT - 1) || '-' || s.season[3:4]
), mornings AS (
    SELECT team_id, game_date,
           avg(pts) OVER five AS pts_last5, avg(reb) OVER five AS reb_last5,
           avg(off_rating) OVER ten AS off_last10, avg(def_rating) OVER ten AS def_last10,
           avg((margin > 0)::INT) OVER five AS win_last5,
           CASE WHEN count(efg) OVER ten = 10 THEN avg(efg) OVER ten END AS efg_last10,
           CASE WHEN count(tov) OVER ten = 10 THEN avg(tov) OVER ten END AS tov_last10,
           CASE WHEN count(reb) OVER ten = 10 THEN avg(reb) OVER ten END AS reb_last10,
           game_date - max(game_date) OVER five AS rest_days, count(*) OVER week AS games_last7
    FROM played
    WINDOW five AS (PARTITION BY team_id ORDER BY turn ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
           ten AS (PARTITION BY team_id ORDER BY turn ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
           week AS (PARTITION BY team_id ORDER BY game_date
                    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY row_number() OVER (PARTITION BY team_id, game_date ORDER BY turn) = 1
), known AS (
    SELECT * FROM played JOIN mornings USING (team_id, game_date)
)
SELECT g.log_id_home, g.log_id_away, g.game_id, g.game_date, team_id_home, team_id_away, g.home_win,
       coalesce(h.net_rating - a.net_rating, 0) AS power_diff,
       coalesce((h.off_rating + h.def_rating) - (a.off_rating + a.def_rating), 0) AS matchup_diff,
       coalesce(h.efg_last10 - a.efg_last10, 0) AS efg_diff_roll,
       coalesce(a.tov_last10 - h.tov_last10, 0) AS tov_diff_roll,
       coalesce(h.reb_last10 - a.reb_last10, 0) AS reb_diff_roll,
       coalesce(h.pace - a.pace, 0) AS pace_diff,
       coalesce((h.rest_days - a.rest_days)::DOUBLE, 0) AS rest_diff,
       coalesce((h.games_last7 - a.games_last7)::DOUBLE, 0) AS schedule_diff,
       coalesce(h.pts_last5 - a.pts_last5, 0) AS points_form_diff,
       coalesce(h.reb_last5 - a.reb_last5, 0) AS reb_form_diff,
       coalesce(h.off_last10 - a.off_last10, 0) AS off_form_diff,
       coalesce(h.def_last10 - a.def_last10, 0) AS def_form_diff,
       coalesce(h.win_last5 - a.win_last5, 0) AS momentum_diff
FROM ordered_games g
JOIN known h ON h.seq = g.seq AND h.side = 'home'
JOIN known a ON a.seq = g.seq AND a.side = 'away'
