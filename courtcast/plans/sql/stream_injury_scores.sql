-- uses: injury_scores
SELECT team_id, report_date, listed, injury_score
FROM injury_scores
QUALIFY report_date = max(report_date) OVER (PARTITION BY team_id)
