-- uses: priced_games
SELECT league_id, season, count(*) AS games,
       avg(((market_prob > 0.5) = (home_win = 1))::INT) AS accuracy,
       avg(-ln(least(greatest(if(home_win = 1, market_prob, 1 - market_prob), 1e-15), 1 - 1e-15)))
           AS log_loss,
       (sum(mid_rank * home_win) - sum(home_win) * (sum(home_win) + 1) / 2)
           / nullif(sum(home_win) * sum(1 - home_win), 0) AS roc_auc
FROM (
    SELECT *, rank() OVER (PARTITION BY league_id, season ORDER BY market_prob)
              + (count(*) OVER (PARTITION BY league_id, season, market_prob) - 1) / 2 AS mid_rank
    FROM priced_games
)
GROUP BY league_id, season
