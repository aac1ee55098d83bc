-- uses: market_edges, load_games
SELECT log_id_home, log_id_away, odds_id, e.game_id, e.game_date,
       if(market_prob < 0.5, 'home', 'away') AS underdog,
       if(market_prob < 0.5, team_id_home, team_id_away) AS underdog_team_id, model_prob,
       market_prob, if(market_prob < 0.5, pts_home > pts_away, pts_away > pts_home) AS upset
FROM market_edges e JOIN load_games USING (log_id_home, log_id_away)
WHERE (market_prob < 0.5 AND model_prob > 0.5) OR (market_prob > 0.5 AND model_prob < 0.5)
