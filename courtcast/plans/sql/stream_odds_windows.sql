-- uses: live_quotes
SELECT event_id, to_timestamp(floor(epoch_us(fetched_at) / 21600e6) * 21600) AS window_start,
       count(*) AS quotes, first(fair_home_prob ORDER BY fetched_at, source_pos) AS open_prob,
       last(fair_home_prob ORDER BY fetched_at, source_pos) AS close_prob,
       min(fair_home_prob) AS low_prob, max(fair_home_prob) AS high_prob
FROM live_quotes
GROUP BY event_id, window_start
