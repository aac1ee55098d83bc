-- uses: ordered_games, game_sides
WITH estimates AS (
    SELECT seq, ((fga_home::DOUBLE - oreb_home + tov_home + 0.44::DOUBLE * fta_home)
               + (fga_away::DOUBLE - oreb_away + tov_away + 0.44::DOUBLE * fta_away)) / 2 AS trips
    FROM ordered_games
), played AS (
    SELECT team_id, season, game_date, trips,
           CASE WHEN trips > 0 THEN pts END AS scored,
           CASE WHEN trips > 0 THEN pts - margin END AS allowed
    FROM game_sides s LEFT JOIN estimates e ON e.seq = s.seq AND e.trips > 0
)
SELECT team_id, season, game_date, count(trips) OVER past AS games,
       100 * sum(scored) OVER past / sum(trips) OVER past AS off_rating,
       100 * sum(allowed) OVER past / sum(trips) OVER past AS def_rating,
       off_rating - def_rating AS net_rating, avg(trips) OVER past AS pace
FROM played
WINDOW past AS (PARTITION BY team_id, season ORDER BY game_date
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY row_number() OVER (PARTITION BY team_id, season, game_date) = 1
