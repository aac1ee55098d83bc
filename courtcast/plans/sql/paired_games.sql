-- Every combination of a dated home row and a dated away row of one game.
-- uses: marked_logs
SELECT h.log_id AS log_id_home, a.log_id AS log_id_away, h.game_id, h.day AS game_date,
       h.season, h.league_id,
       h.team_id AS team_id_home, h.pts AS pts_home, h.fgm AS fgm_home, h.fga AS fga_home,
       h.fg3m AS fg3m_home, h.ftm AS ftm_home, h.fta AS fta_home, h.oreb AS oreb_home,
       h.reb AS reb_home, h.ast AS ast_home, h.tov AS tov_home, h.off_rating AS off_rating_home,
       h.def_rating AS def_rating_home, h.net_rating AS net_rating_home, h.pace AS pace_home,
       a.team_id AS team_id_away, a.pts AS pts_away, a.fgm AS fgm_away, a.fga AS fga_away,
       a.fg3m AS fg3m_away, a.ftm AS ftm_away, a.fta AS fta_away, a.oreb AS oreb_away,
       a.reb AS reb_away, a.ast AS ast_away, a.tov AS tov_away, a.off_rating AS off_rating_away,
       a.def_rating AS def_rating_away, a.net_rating AS net_rating_away, a.pace AS pace_away,
       h.pts::BIGINT + a.pts AS total_points, h.pts::BIGINT - a.pts AS margin_home,
       CASE WHEN h.pts > a.pts THEN 1 ELSE 0 END AS home_win
FROM marked_logs h
JOIN marked_logs a ON a.game_id = h.game_id
WHERE h.is_home AND a.is_away AND h.day IS NOT NULL AND a.day IS NOT NULL
