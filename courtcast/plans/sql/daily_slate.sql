-- uses: announced_games
SELECT game_id, home_team_id, visitor_team_id, source_pos,
       coalesce(h.nickname, home_team_id::VARCHAR) AS home_name,
       coalesce(a.nickname, visitor_team_id::VARCHAR) AS away_name,
       coalesce(h.full_name, home_team_id::VARCHAR) AS home_market_name,
       coalesce(a.full_name, visitor_team_id::VARCHAR) AS away_market_name
FROM announced_games
LEFT JOIN teams h ON h.team_id = home_team_id
LEFT JOIN teams a ON a.team_id = visitor_team_id
WHERE game_date = DATE '2024-03-15'
