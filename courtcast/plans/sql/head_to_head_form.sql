-- uses: ordered_games, game_sides
SELECT log_id_home, log_id_away, game_id, game_date, team_id_home, team_id_away,
       count(margin)::INT AS meetings, avg((margin > 0)::INT) AS h2h_win_rate,
       avg(margin) AS h2h_margin, max(met) AS last_meeting
FROM (
    SELECT g.*, m.margin, m.game_date AS met
    FROM ordered_games g
    LEFT JOIN game_sides m
      ON m.team_id = g.team_id_home AND m.opponent_id = g.team_id_away AND m.game_date < g.game_date
    WHERE g.team_id_home <> g.team_id_away
    QUALIFY row_number() OVER (PARTITION BY g.seq ORDER BY m.seq DESC) <= 5
)
GROUP BY ALL
