-- uses: daily_slate, team_snapshots
SELECT *, if(team_id IS NULL, 'no_team', 'no_games') AS reason
FROM (
    SELECT game_id, 'home' AS side, home_team_id AS team_id FROM daily_slate
    UNION ALL
    SELECT game_id, 'away', visitor_team_id FROM daily_slate
) ANTI JOIN team_snapshots USING (team_id)
