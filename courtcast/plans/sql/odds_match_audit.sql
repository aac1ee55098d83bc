-- uses: resolved_odds, merge_odds
SELECT *,
       CASE WHEN games > 0 THEN 'matched'
            WHEN odds_day IS NULL THEN 'bad_date'
            WHEN NOT EXISTS (FROM teams WHERE lower(full_name) = home_name)
              OR NOT EXISTS (FROM teams WHERE lower(full_name) = away_name) THEN 'unknown_team'
            WHEN EXISTS (FROM merge_odds WHERE game_date = odds_day AND home_team_name = away_name
                                           AND away_team_name = home_name) THEN 'sides_swapped'
            ELSE 'no_game' END AS verdict
FROM (
    SELECT * EXCLUDE (line), (SELECT count(*) FROM merge_odds WHERE odds_id = o.odds_id) AS games
    FROM resolved_odds o
)
