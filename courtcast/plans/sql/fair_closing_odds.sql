-- uses: merge_odds, fair_market_odds
SELECT log_id_home, log_id_away, if(fair_home_prob IS NULL, NULL, m.odds_id) AS odds_id, game_id,
       game_date, fair_home_prob
FROM merge_odds m LEFT JOIN fair_market_odds f ON f.odds_id = m.odds_id
QUALIFY row_number() OVER (
    PARTITION BY game_id
    ORDER BY log_id_home DESC, log_id_away DESC, fair_home_prob IS NULL, m.odds_id DESC
) = 1
