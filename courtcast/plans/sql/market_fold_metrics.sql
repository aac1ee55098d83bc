-- uses: walk_forward_folds, priced_games
SELECT test_fold AS fold, min(row_pos) AS train_rows, count(*) AS test_rows,
       avg(((market_prob > 0.5) = (home_win = 1))::INT) AS accuracy,
       avg(-ln(least(greatest(if(home_win = 1, market_prob, 1 - market_prob), 1e-15), 1 - 1e-15)))
           AS log_loss,
       (sum(mid_rank * home_win) - sum(home_win) * (sum(home_win) + 1) / 2)
           / nullif(sum(home_win) * sum(1 - home_win), 0) AS roc_auc,
       avg(market_prob) AS avg_prob, stddev_pop(market_prob) AS std_prob
FROM (
    SELECT *, rank() OVER (PARTITION BY test_fold ORDER BY market_prob)
              + (count(*) OVER (PARTITION BY test_fold, market_prob) - 1) / 2 AS mid_rank
    FROM walk_forward_folds JOIN priced_games USING (log_id_home, log_id_away, odds_id)
)
WHERE test_fold IS NOT NULL
GROUP BY test_fold
