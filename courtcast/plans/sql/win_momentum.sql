-- uses: game_form
SELECT log_id_home, log_id_away, game_id,
       h.win_last5 AS home_win_last5, a.win_last5 AS away_win_last5,
       h.win_last10 AS home_win_last10, a.win_last10 AS away_win_last10,
       h.win_last5 - a.win_last5 AS momentum_diff,
       h.win_last10 - a.win_last10 AS win_pct_last10_diff
FROM game_form
