-- uses: build_history
SELECT * FROM build_history
QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY fetched_at DESC, log_id DESC) = 1
