-- uses: game_form
SELECT log_id_home, log_id_away, game_id, game_date, team_id_home, team_id_away,
       h.games_last7 AS home_games_last7, a.games_last7 AS away_games_last7,
       h.games_last7 - a.games_last7 AS schedule_diff
FROM game_form
