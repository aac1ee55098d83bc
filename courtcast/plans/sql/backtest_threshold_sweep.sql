-- uses: staked_games
SELECT threshold_pct, season, count(*) FILTER (chosen) AS bets,
       count(*) FILTER (chosen AND home_win = 1) AS wins,
       coalesce(sum(earned) FILTER (chosen), 0) AS profit, profit / nullif(bets, 0) AS roi
FROM (
    SELECT *, edge > threshold_pct / 100 AND market_prob > 0.20 AND market_prob < 0.80 AS chosen
    FROM (SELECT *, unnest(range(16))::INT AS threshold_pct FROM staked_games)
)
GROUP BY threshold_pct, season
