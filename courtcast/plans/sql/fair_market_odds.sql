SELECT odds_id,
       CASE WHEN isfinite(h) THEN if(h > 0, 100, abs(h)) / (abs(h) + 100) END AS implied_home,
       CASE WHEN isfinite(a) THEN if(a > 0, 100, abs(a)) / (abs(a) + 100) END AS implied_away,
       implied_home + implied_away AS implied_total,
       implied_home / nullif(implied_total, 0) AS fair_home_prob,
       implied_away / nullif(implied_total, 0) AS fair_away_prob
FROM (SELECT odds_id, moneyline_home AS h, moneyline_away AS a FROM historical_odds)
