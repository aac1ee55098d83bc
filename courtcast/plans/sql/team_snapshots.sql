-- uses: daily_snapshots
SELECT team_id, side, last_game_id, last_game_date,
       (DATE '2024-03-15' - last_game_date)::INT AS rest_days,
       * EXCLUDE (team_id, side, last_game_id, last_game_date)
FROM daily_snapshots
WHERE last_game_date < DATE '2024-03-15'
QUALIFY last_game_date = max(last_game_date) OVER (PARTITION BY team_id)
