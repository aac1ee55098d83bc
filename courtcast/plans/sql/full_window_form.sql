-- uses: game_form
SELECT log_id_home, log_id_away, game_id,
       h.efg_last10 AS home_efg_last10, a.efg_last10 AS away_efg_last10,
       h.tov_last10 AS home_tov_last10, a.tov_last10 AS away_tov_last10,
       h.reb_last10 AS home_reb_last10, a.reb_last10 AS away_reb_last10,
       h.efg_last10 - a.efg_last10 AS efg_diff_roll,
       a.tov_last10 - h.tov_last10 AS tov_diff_roll,
       h.reb_last10 - a.reb_last10 AS reb_diff_roll
FROM game_form
