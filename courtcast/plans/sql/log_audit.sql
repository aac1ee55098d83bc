-- uses: marked_logs, load_games
SELECT *, CASE WHEN home_rows = 0 OR away_rows = 0 THEN 'unpaired'
               WHEN kept_rows = 0 THEN 'bad_score'
               WHEN kept_rows > 1 THEN 'multiplied' ELSE 'ok' END AS verdict
FROM (
    SELECT game_id, count(*) AS log_rows, count(*) - count(day) AS undated_rows,
           count(day) FILTER (is_home) AS home_rows, count(day) FILTER (is_away) AS away_rows,
           (SELECT count(*) FROM load_games g WHERE g.game_id = l.game_id) AS kept_rows
    FROM marked_logs l
    GROUP BY game_id
)
