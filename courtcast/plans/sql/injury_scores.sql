SELECT report_date, team_id, count(*) AS listed,
       sum(CASE status WHEN 'Out' THEN 1.0 WHEN 'Doubtful' THEN 0.8 WHEN 'Questionable' THEN 0.5
                       WHEN 'Probable' THEN 0.1 ELSE 0 END)::DOUBLE AS injury_score
FROM injury_reports JOIN teams ON code = team
GROUP BY report_date, team_id
