-- uses: marked_logs
WITH corrected AS (
    SELECT * FROM marked_logs WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team_id, day, game_id
                               ORDER BY fetched_at DESC, log_id DESC) = 1
), latest AS (
    SELECT * FROM corrected
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY day DESC, game_id DESC) <= 5
)
SELECT team_id, count(*)::INT AS games_used, max(day) AS last_game_date,
       last(game_id ORDER BY day, game_id) AS last_game_id,
       avg(pts) AS pts_last5, avg(reb) AS reb_last5, avg(ast) AS ast_last5
FROM latest
GROUP BY team_id
