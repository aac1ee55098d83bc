-- uses: load_games, resolved_odds
SELECT log_id_home, log_id_away, odds_id, game_id, game_date,
       lower(h.full_name) AS home_team_name, lower(a.full_name) AS away_team_name,
       line AS moneyline_home,
       CASE WHEN line < 0 THEN -line / (100 - line) ELSE 100 / (line + 100) END AS market_prob
FROM load_games
LEFT JOIN teams h ON h.team_id = team_id_home
LEFT JOIN teams a ON a.team_id = team_id_away
LEFT JOIN resolved_odds
  ON odds_day = game_date AND home_name = lower(h.full_name) AND away_name = lower(a.full_name)
