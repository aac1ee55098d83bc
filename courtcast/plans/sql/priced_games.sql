-- The games once per quote that has a home line, with their split.
-- uses: load_games, merge_odds
SELECT g.*, odds_id, moneyline_home, market_prob,
       CASE WHEN g.game_date < DATE '2021-01-01' THEN 'train' ELSE 'test' END AS data_split
FROM load_games g JOIN merge_odds USING (log_id_home, log_id_away)
WHERE market_prob IS NOT NULL
