-- uses: slate_quotes, slate_features
SELECT source_pos, game_id, fetched_at, fair_home_prob,
       least(greatest((70 + 2 * power_diff) / 128, 0.01), 0.99) AS model_prob,
       model_prob - fair_home_prob AS edge,
       CASE WHEN edge >= 0.05 THEN 'BET HOME' WHEN edge <= -0.05 THEN 'BET AWAY' ELSE 'NO BET' END
           AS bet_signal
FROM slate_quotes JOIN slate_features USING (game_id) JOIN odds_events USING (source_pos)
