-- The games with their place in game order and both sides' effective field-goal share.
-- uses: load_games
SELECT *, row_number() OVER (ORDER BY game_date, game_id, log_id_home, log_id_away) AS seq,
       (fgm_home + 0.5::DOUBLE * fg3m_home) / nullif(fga_home, 0) AS efg_home,
       (fgm_away + 0.5::DOUBLE * fg3m_away) / nullif(fga_away, 0) AS efg_away
FROM load_games
