-- uses: market_edges
SELECT count(*) AS games,
       avg(((model_prob > 0.5) = (home_win = 1))::INT) AS accuracy,
       avg(-ln(least(greatest(if(home_win = 1, model_prob, 1 - model_prob), 1e-15), 1 - 1e-15)))
           AS log_loss,
       (sum(mid_rank * home_win) - sum(home_win) * (sum(home_win) + 1) / 2)
           / nullif(sum(home_win) * sum(1 - home_win), 0) AS roc_auc,
       min(model_prob) AS min_prob, max(model_prob) AS max_prob, avg(model_prob) AS avg_prob,
       avg(home_win) AS win_rate
FROM (
    SELECT *, rank() OVER (ORDER BY model_prob)
              + (count(*) OVER (PARTITION BY model_prob) - 1) / 2 AS mid_rank
    FROM market_edges WHERE data_split = 'test'
)
