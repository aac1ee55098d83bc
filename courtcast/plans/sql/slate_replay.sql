-- uses: announced_games, daily_snapshots
SELECT s.game_date, s.game_id, home_team_id, visitor_team_id,
       h.team_id IS NOT NULL AND a.team_id IS NOT NULL AS has_history,
       h.net_rating - a.net_rating AS power_diff,
       (h.off_rating + h.def_rating) - (a.off_rating + a.def_rating) AS matchup_diff,
       h.efg_last10 - a.efg_last10 AS efg_diff_roll,
       a.tov_last10 - h.tov_last10 AS tov_diff_roll,
       h.reb_last10 - a.reb_last10 AS reb_diff_roll,
       h.pace - a.pace AS pace_diff,
       (a.last_game_date - h.last_game_date)::DOUBLE AS rest_diff,
       (h.games_last7 - a.games_last7)::DOUBLE AS schedule_diff,
       h.pts_last5 - a.pts_last5 AS points_form_diff,
       h.reb_last5 - a.reb_last5 AS reb_form_diff,
       h.off_last10 - a.off_last10 AS off_form_diff,
       h.def_last10 - a.def_last10 AS def_form_diff,
       h.win_last5 - a.win_last5 AS momentum_diff
FROM announced_games s
ASOF LEFT JOIN daily_snapshots h ON h.team_id = s.home_team_id AND s.game_date > h.last_game_date
ASOF LEFT JOIN daily_snapshots a ON a.team_id = s.visitor_team_id AND s.game_date > a.last_game_date
