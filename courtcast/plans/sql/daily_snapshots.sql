-- Each team's last side of each day that it played, with missing measures as 0.
-- uses: side_form
SELECT team_id, side, game_id AS last_game_id, game_date AS last_game_date,
       coalesce(off_rating, 0) AS off_rating, coalesce(def_rating, 0) AS def_rating,
       coalesce(net_rating, 0) AS net_rating, coalesce(pace, 0) AS pace,
       coalesce(pts_last5, 0) AS pts_last5, coalesce(reb_last5, 0) AS reb_last5,
       coalesce(off_last10, 0) AS off_last10, coalesce(def_last10, 0) AS def_last10,
       coalesce(efg_last10, 0) AS efg_last10, coalesce(tov_last10, 0) AS tov_last10,
       coalesce(reb_last10, 0) AS reb_last10, coalesce(games_last7, 0) AS games_last7,
       coalesce(win_last5, 0) AS win_last5
FROM side_form
QUALIFY row_number() OVER (PARTITION BY team_id, game_date ORDER BY seq DESC, turn) = 1
