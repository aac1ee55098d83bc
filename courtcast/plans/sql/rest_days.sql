-- uses: game_form
SELECT log_id_home, log_id_away, game_id, game_date, team_id_home, team_id_away,
       h.rest_days AS home_rest_days, a.rest_days AS away_rest_days,
       h.rest_days - a.rest_days AS rest_diff
FROM game_form
