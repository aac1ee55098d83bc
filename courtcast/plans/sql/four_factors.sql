-- uses: ordered_games
SELECT log_id_home, log_id_away, game_id, efg_home, efg_away, efg_home - efg_away AS efg_diff,
       fta_home / nullif(fga_home, 0) AS ft_rate_home,
       fta_away / nullif(fga_away, 0) AS ft_rate_away, ft_rate_home - ft_rate_away AS ft_rate_diff,
       tov_away::BIGINT - tov_home AS tov_diff, reb_home::BIGINT - reb_away AS reb_diff,
       reb_diff + tov_diff AS poss_diff
FROM ordered_games
