-- uses: game_form
SELECT log_id_home, log_id_away, game_id, game_date, team_id_home, team_id_away, home_win,
       h.pts_last5 AS home_pts_last5, a.pts_last5 AS away_pts_last5,
       h.reb_last5 AS home_reb_last5, a.reb_last5 AS away_reb_last5,
       h.pts_last5 - a.pts_last5 AS points_form_diff,
       h.reb_last5 - a.reb_last5 AS reb_form_diff
FROM game_form
