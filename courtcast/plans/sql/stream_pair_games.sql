-- uses: load_games
SELECT log_id_home, log_id_away, game_id, game_date, team_id_home, team_id_away, pts_home, pts_away,
       total_points, margin_home, home_win
FROM load_games
