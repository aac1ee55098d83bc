-- uses: live_quotes
SELECT event_id, * EXCLUDE (event_id, commence_time, is_first)
FROM live_quotes
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, source_pos DESC) = 1
