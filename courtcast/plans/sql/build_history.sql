-- uses: usable_ratings
SELECT l.* REPLACE (nullif(game_date, '') AS game_date, nullif(team_name, '') AS team_name,
                    nullif(matchup, '') AS matchup),
       r.* EXCLUDE (team_id, season)
FROM team_game_logs l
LEFT JOIN usable_ratings r ON r.team_id = l.team_id AND r.season = l.season
WHERE l.season_type = 'Regular Season'
  AND l.season IN ('2019-20', '2020-21', '2021-22', '2022-23', '2023-24')
