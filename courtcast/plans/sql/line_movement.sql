-- uses: live_quotes
SELECT event_id, count(*) AS quotes, min(fetched_at) AS opened_at, max(fetched_at) AS closed_at,
       first(fair_home_prob ORDER BY fetched_at, source_pos) AS open_prob,
       last(fair_home_prob ORDER BY fetched_at, source_pos) AS close_prob,
       close_prob - open_prob AS net_move, max(abs(fair_home_prob - earlier)) AS max_step
FROM (
    SELECT *,
           lag(fair_home_prob) OVER (PARTITION BY event_id ORDER BY fetched_at, source_pos)
               AS earlier
    FROM live_quotes WHERE fetched_at <= commence_time
)
GROUP BY event_id
