-- uses: daily_slate, team_snapshots
SELECT game_id, home_team_id, visitor_team_id,
       h.net_rating - a.net_rating AS power_diff,
       (h.off_rating + h.def_rating) - (a.off_rating + a.def_rating) AS matchup_diff,
       h.efg_last10 - a.efg_last10 AS efg_diff_roll,
       a.tov_last10 - h.tov_last10 AS tov_diff_roll,
       h.reb_last10 - a.reb_last10 AS reb_diff_roll,
       h.pace - a.pace AS pace_diff,
       (h.rest_days - a.rest_days)::DOUBLE AS rest_diff,
       (h.games_last7 - a.games_last7)::DOUBLE AS schedule_diff,
       h.pts_last5 - a.pts_last5 AS points_form_diff,
       h.reb_last5 - a.reb_last5 AS reb_form_diff,
       h.off_last10 - a.off_last10 AS off_form_diff,
       h.def_last10 - a.def_last10 AS def_form_diff,
       h.win_last5 - a.win_last5 AS momentum_diff
FROM daily_slate
JOIN team_snapshots h ON h.team_id = home_team_id
JOIN team_snapshots a ON a.team_id = visitor_team_id
