-- The first listing of each game on each day.
SELECT * FROM scoreboard
QUALIFY row_number() OVER (PARTITION BY game_date, game_id ORDER BY source_pos) = 1
