-- uses: paired_games
SELECT * FROM paired_games WHERE total_points > 150 AND total_points < 300
