-- Each game from both teams' sides. `turn` orders a team's appearances, home before away.
-- uses: ordered_games
SELECT seq, 2 * seq AS turn, 'home' AS side, log_id_home, log_id_away, game_id, game_date, season,
       home_win, team_id_home AS team_id, team_id_away AS opponent_id, margin_home AS margin,
       pts_home AS pts, reb_home AS reb, ast_home AS ast, tov_home AS tov, efg_home AS efg,
       off_rating_home AS off_rating, def_rating_home AS def_rating, net_rating_home AS net_rating,
       pace_home AS pace, net_rating_away AS opponent_net_rating
FROM ordered_games
UNION ALL
SELECT seq, 2 * seq + 1, 'away', log_id_home, log_id_away, game_id, game_date, season,
       home_win, team_id_away, team_id_home, -margin_home,
       pts_away, reb_away, ast_away, tov_away, efg_away,
       off_rating_away, def_rating_away, net_rating_away, pace_away, net_rating_home
FROM ordered_games
