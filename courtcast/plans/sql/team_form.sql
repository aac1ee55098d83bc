-- uses: game_sides
SELECT log_id_home, log_id_away, game_id, side, team_id, game_date,
       avg(pts) OVER five AS pts_last5, avg(reb) OVER five AS reb_last5,
       avg(ast) OVER five AS ast_last5, avg((margin > 0)::INT) OVER five AS win_last5
FROM game_sides
WINDOW five AS (PARTITION BY team_id ORDER BY turn ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
