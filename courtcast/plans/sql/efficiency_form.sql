-- uses: game_form
SELECT log_id_home, log_id_away, game_id,
       h.off_last10 AS home_off_last10, a.off_last10 AS away_off_last10,
       h.def_last10 AS home_def_last10, a.def_last10 AS away_def_last10,
       h.off_last10 - a.off_last10 AS off_form_diff,
       h.def_last10 - a.def_last10 AS def_form_diff
FROM game_form
