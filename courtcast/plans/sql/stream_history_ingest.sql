-- uses: build_history
SELECT DISTINCT * EXCLUDE (log_id, fetched_at) FROM build_history
