-- uses: game_sides
SELECT *, coalesce(rest_days = 1, false) AS back_to_back
FROM (
    SELECT log_id_home, log_id_away, game_id, side, team_id, game_date,
           (game_date - max(game_date) OVER past)::INT AS rest_days,
           count(*) OVER week AS games_prior7
    FROM game_sides
    WINDOW past AS (PARTITION BY team_id ORDER BY game_date
                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
           week AS (PARTITION BY team_id ORDER BY game_date
                    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
