-- uses: market_edges
SELECT count(*) FILTER (is_bet) AS bets, avg(model_prob) FILTER (is_bet) AS avg_model_prob,
       avg(market_prob) FILTER (is_bet) AS avg_market_prob,
       coalesce(avg(edge) FILTER (is_bet), 0) AS avg_edge,
       count(*) FILTER (is_bet AND (pick = 'home') = (home_win = 1)) AS wins,
       coalesce(wins / nullif(bets, 0), 0) AS win_rate, bets / nullif(count(*), 0) AS bet_share
FROM market_edges
