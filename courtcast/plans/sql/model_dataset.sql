-- uses: marked_logs
SELECT h.game_id, h.log_id AS log_id_home, h.league_id AS league_id_home, h.season AS season_home,
       h.season_type AS season_type_home, h.game_date AS game_date_home, h.team_id AS team_id_home,
       h.team_name AS team_name_home, h.matchup AS matchup_home, h.pts AS pts_home,
       h.fgm AS fgm_home, h.fga AS fga_home, h.fg3m AS fg3m_home, h.ftm AS ftm_home,
       h.fta AS fta_home, h.oreb AS oreb_home, h.reb AS reb_home, h.ast AS ast_home,
       h.tov AS tov_home, h.fetched_at AS fetched_at_home,
       h.rating_team_name AS rating_team_name_home, h.off_rating AS off_rating_home,
       h.def_rating AS def_rating_home, h.net_rating AS net_rating_home, h.pace AS pace_home,
       a.log_id AS log_id_away, a.league_id AS league_id_away, a.season AS season_away,
       a.season_type AS season_type_away, a.game_date AS game_date_away, a.team_id AS team_id_away,
       a.team_name AS team_name_away, a.matchup AS matchup_away, a.pts AS pts_away,
       a.fgm AS fgm_away, a.fga AS fga_away, a.fg3m AS fg3m_away, a.ftm AS ftm_away,
       a.fta AS fta_away, a.oreb AS oreb_away, a.reb AS reb_away, a.ast AS ast_away,
       a.tov AS tov_away, a.fetched_at AS fetched_at_away,
       a.rating_team_name AS rating_team_name_away, a.off_rating AS off_rating_away,
       a.def_rating AS def_rating_away, a.net_rating AS net_rating_away, a.pace AS pace_away,
       h.pts::BIGINT + a.pts AS total_points, CASE WHEN h.pts > a.pts THEN 1 ELSE 0 END AS home_win
FROM marked_logs h
JOIN marked_logs a ON a.game_id = h.game_id
WHERE h.is_home AND NOT a.is_home
