-- The held-out games with what a stake of 1 on the home team earns.
-- uses: market_edges, priced_games
SELECT e.*, season,
       CASE WHEN e.home_win = 0 THEN -1 WHEN moneyline_home > 0 THEN moneyline_home / 100
            ELSE 100 / nullif(-moneyline_home, 0) END AS earned
FROM market_edges e JOIN priced_games USING (log_id_home, log_id_away, odds_id)
WHERE e.data_split = 'test'
