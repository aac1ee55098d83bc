-- uses: game_sides
SELECT team_id, season,
       count(*) FILTER (side = 'home') AS home_games, count(*) FILTER (side = 'away') AS away_games,
       avg((margin > 0)::INT) FILTER (side = 'home') AS home_win_rate,
       avg((margin > 0)::INT) FILTER (side = 'away') AS away_win_rate,
       avg(margin) FILTER (side = 'home') AS home_margin,
       avg(margin) FILTER (side = 'away') AS away_margin,
       home_margin - away_margin AS home_advantage
FROM game_sides
GROUP BY team_id, season
