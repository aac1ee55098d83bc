-- uses: priced_games, feature_table
SELECT p.log_id_home, p.log_id_away, odds_id, p.game_id, p.game_date, season, league_id, data_split,
       f.* EXCLUDE (log_id_home, log_id_away, game_id, game_date, team_id_home, team_id_away),
       market_prob
FROM priced_games p
JOIN feature_table f ON f.log_id_home = p.log_id_home AND f.log_id_away = p.log_id_away
