-- uses: load_games
SELECT log_id_home, log_id_away, game_id, net_rating_home - net_rating_away AS power_diff,
       (off_rating_home - def_rating_away) - (off_rating_away - def_rating_home) AS matchup_diff,
       def_rating_away - def_rating_home AS def_rating_diff, pace_home - pace_away AS pace_diff,
       1 AS home_team
FROM load_games
