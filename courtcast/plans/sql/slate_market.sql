-- uses: daily_slate, slate_quotes, injury_scores
WITH first_quotes AS (
    SELECT * FROM slate_quotes QUALIFY source_pos = min(source_pos) OVER (PARTITION BY game_id)
)
SELECT game_id, home_name, away_name, o.source_pos IS NOT NULL AS has_odds,
       o.source_pos AS odds_pos, home_moneyline, away_moneyline, fair_home_prob,
       coalesce(h.injury_score, 0) AS home_injury, coalesce(a.injury_score, 0) AS away_injury
FROM daily_slate
LEFT JOIN first_quotes o USING (game_id)
LEFT JOIN injury_scores h ON h.team_id = home_team_id AND h.report_date = DATE '2024-03-15'
LEFT JOIN injury_scores a ON a.team_id = visitor_team_id AND a.report_date = DATE '2024-03-15'
