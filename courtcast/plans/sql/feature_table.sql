-- uses: game_form
SELECT log_id_home, log_id_away, game_id, game_date, team_id_home, team_id_away, home_win,
       coalesce(h.net_rating - a.net_rating, 0) AS power_diff,
       coalesce((h.off_rating + h.def_rating) - (a.off_rating + a.def_rating), 0) AS matchup_diff,
       coalesce(h.efg_last10 - a.efg_last10, 0) AS efg_diff_roll,
       coalesce(a.tov_last10 - h.tov_last10, 0) AS tov_diff_roll,
       coalesce(h.reb_last10 - a.reb_last10, 0) AS reb_diff_roll,
       coalesce(h.pace - a.pace, 0) AS pace_diff,
       coalesce((h.rest_days - a.rest_days)::DOUBLE, 0) AS rest_diff,
       coalesce((h.games_last7 - a.games_last7)::DOUBLE, 0) AS schedule_diff,
       coalesce(h.pts_last5 - a.pts_last5, 0) AS points_form_diff,
       coalesce(h.reb_last5 - a.reb_last5, 0) AS reb_form_diff,
       coalesce(h.off_last10 - a.off_last10, 0) AS off_form_diff,
       coalesce(h.def_last10 - a.def_last10, 0) AS def_form_diff,
       coalesce(h.win_last5 - a.win_last5, 0) AS momentum_diff
FROM game_form
