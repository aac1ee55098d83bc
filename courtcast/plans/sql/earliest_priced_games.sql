-- uses: priced_games
SELECT row_number() OVER (ORDER BY game_date, game_id, log_id_home, log_id_away, odds_id)::INT
           AS row_no,
       log_id_home, log_id_away, odds_id, game_id, game_date, team_id_home, team_id_away,
       market_prob
FROM priced_games
QUALIFY row_no <= 10
