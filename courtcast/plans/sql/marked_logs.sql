-- History rows with their day and their home and away marks.
-- uses: build_history
SELECT *,
       CASE WHEN regexp_matches(game_date, '^\d{4}-\d\d-\d\d') AND game_date >= '0001'
            THEN try_cast(game_date[:10] AS DATE) END AS day,
       regexp_matches(matchup, 'vs[^\n]') AS is_home,
       contains(matchup, '@') AS is_away
FROM build_history
