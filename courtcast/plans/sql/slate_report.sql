-- uses: slate_market, slate_features
WITH forecasts AS (
    SELECT m.*,
           CASE WHEN power_diff IS NULL THEN 'no_history' WHEN has_odds THEN 'priced'
                ELSE 'no_odds' END AS status,
           CASE WHEN power_diff IS NOT NULL
                THEN least(greatest((70 + 2 * power_diff) / 128, 0.01), 0.99) END AS model_prob,
           CASE WHEN model_prob > 0.5 THEN home_name WHEN model_prob <= 0.5 THEN away_name
                END AS winner,
           model_prob - fair_home_prob AS edge,
           CASE WHEN status <> 'priced' THEN NULL WHEN edge >= 0.05 THEN 'BET HOME'
                WHEN edge <= -0.05 THEN 'BET AWAY' ELSE 'NO BET' END AS bet_signal
    FROM slate_market m LEFT JOIN slate_features USING (game_id)
)
SELECT game_id, status, model_prob, winner, edge, bet_signal,
       coalesce(home_name, 'nan') || ' vs ' || coalesce(away_name, 'nan') || ' | ' || CASE status
           WHEN 'no_history' THEN 'Not enough feature history'
           WHEN 'no_odds' THEN printf(
               'Model: %.2f | Prediction: %s | Injuries H:%.1f A:%.1f | Vegas: not found',
               model_prob, winner, home_injury, away_injury)
           ELSE printf(
               'Model: %.2f | Vegas: %s | Edge: %s | Prediction: %s | Injuries H:%.1f A:%.1f | %s',
               model_prob, coalesce(printf('%.2f', fair_home_prob), 'nan'),
               coalesce(printf('%+.2f', edge), '+nan'),
               winner, home_injury, away_injury, bet_signal)
       END AS report_line
FROM forecasts
