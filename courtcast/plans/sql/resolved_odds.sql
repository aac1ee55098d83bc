-- Historical quotes with their day, full team names and finite home line.
SELECT odds_id,
       CASE WHEN regexp_matches(game_date, '^\d{4}-\d\d-\d\d') AND game_date >= '0001'
            THEN try_cast(game_date[:10] AS DATE) END AS odds_day,
       coalesce(h.full_name, home) AS home_name, coalesce(a.full_name, away) AS away_name,
       CASE WHEN isfinite(moneyline_home) THEN moneyline_home END AS line
FROM historical_odds
LEFT JOIN team_aliases h ON h.alias = lower(home)
LEFT JOIN team_aliases a ON a.alias = lower(away)
