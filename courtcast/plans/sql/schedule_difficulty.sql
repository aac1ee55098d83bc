-- uses: game_sides
WITH against_others AS (
    SELECT seq, side,
           (sum((margin > 0)::INT) OVER everyone - sum((margin > 0)::INT) OVER this_one)
               / nullif(count(*) OVER everyone - count(*) OVER this_one, 0) AS win_share
    FROM game_sides
    WINDOW everyone AS (PARTITION BY team_id, season),
           this_one AS (PARTITION BY team_id, season, opponent_id)
)
SELECT team_id, season, count(*) AS games, avg(opponent_net_rating) AS opp_net_rating,
       avg(win_share) AS opp_win_rate
FROM game_sides s JOIN against_others o ON o.seq = s.seq AND o.side <> s.side
GROUP BY team_id, season
