-- uses: book_prices
SELECT event_id, source_pos, count(*)::INT AS books, median(fair_home_prob) AS median_prob,
       min(fair_home_prob) AS min_prob, max(fair_home_prob) AS max_prob,
       max(home_moneyline) AS best_home_moneyline, max(away_moneyline) AS best_away_moneyline
FROM book_prices
WHERE fair_home_prob IS NOT NULL AND source_pos IN (
    SELECT last(source_pos ORDER BY fetched_at, source_pos)
    FROM odds_events WHERE fetched_at <= commence_time GROUP BY event_id
)
GROUP BY event_id, source_pos
