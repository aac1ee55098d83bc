-- uses: priced_games
SELECT log_id_home, log_id_away, odds_id, game_id, game_date, row_pos,
       CASE WHEN n - row_pos <= 5 * (n // 6) THEN 5 - (n - 1 - row_pos) // (n // 6) END::INT
           AS test_fold
FROM (
    SELECT *, count(*) OVER () AS n,
           row_number() OVER (ORDER BY game_date, game_id, log_id_home, log_id_away, odds_id) - 1
               AS row_pos
    FROM priced_games WHERE data_split = 'test'
)
WHERE n >= 6
