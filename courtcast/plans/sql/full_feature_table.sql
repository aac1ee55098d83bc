-- uses: game_form, feature_table, rating_diffs, four_factors
WITH details AS (
    SELECT g.log_id_home, g.log_id_away,
           COLUMNS('^(pts|fg\w+|ft[am]|o?reb|ast|tov|\w+_rating|pace)_(home|away)$'),
           h.pts_last5 AS home_pts_last5, h.reb_last5 AS home_reb_last5,
           h.off_last10 AS home_off_last10, h.def_last10 AS home_def_last10,
           h.efg_last10 AS home_efg_last10, h.tov_last10 AS home_tov_last10,
           h.reb_last10 AS home_reb_last10, h.win_last5 AS home_win_last5,
           h.games_last7 AS home_games_last7, h.rest_days AS home_rest_days,
           h.win_last10 AS home_win_last10,
           a.pts_last5 AS away_pts_last5, a.reb_last5 AS away_reb_last5,
           a.off_last10 AS away_off_last10, a.def_last10 AS away_def_last10,
           a.efg_last10 AS away_efg_last10, a.tov_last10 AS away_tov_last10,
           a.reb_last10 AS away_reb_last10, a.win_last5 AS away_win_last5,
           a.games_last7 AS away_games_last7, a.rest_days AS away_rest_days,
           a.win_last10 AS away_win_last10,
           def_rating_diff, home_team, f.* EXCLUDE (log_id_home, log_id_away, game_id),
           h.win_last10 - a.win_last10 AS win_pct_last10_diff
    FROM game_form g
    JOIN rating_diffs USING (log_id_home, log_id_away)
    JOIN four_factors f USING (log_id_home, log_id_away)
)
SELECT g.log_id_home, g.log_id_away, g.game_id, g.game_date, g.team_id_home, g.team_id_away,
       g.season, g.league_id, g.total_points, g.margin_home,
       f.* EXCLUDE (log_id_home, log_id_away, game_id, game_date, team_id_home, team_id_away),
       coalesce(COLUMNS(d.* EXCLUDE (log_id_home, log_id_away)), 0)
FROM game_form g
JOIN feature_table f USING (log_id_home, log_id_away)
JOIN details d USING (log_id_home, log_id_away)
