-- uses: training_set
SELECT log_id_home, log_id_away, odds_id, game_id, game_date, data_split, home_win, market_prob,
       CASE WHEN data_split = 'test'
            THEN least(greatest((70 + 2 * power_diff) / 128, 0.01), 0.99) END AS model_prob,
       model_prob - market_prob AS edge,
       CASE WHEN model_prob > 0.5 THEN 'home' WHEN model_prob <= 0.5 THEN 'away' END AS pick,
       data_split = 'test' AND market_prob > 0.10 AND market_prob < 0.90 AS in_range,
       data_split = 'test' AND edge > 0.05 AND market_prob > 0.20 AND market_prob < 0.80 AS is_bet
FROM training_set
