-- uses: announced_games, book_prices
WITH matches AS (
    SELECT g.game_date, g.game_id, home_team_id, visitor_team_id, p.*,
           count(*) OVER (PARTITION BY g.game_date, g.game_id) AS polls
    FROM announced_games g
    LEFT JOIN teams h ON h.team_id = home_team_id
    LEFT JOIN teams a ON a.team_id = visitor_team_id
    JOIN book_prices p
      ON make_timestamp(epoch_us(commence_time))::DATE = g.game_date
     AND translate(lower(home_team_name), ' .', '')
         = translate(lower(coalesce(h.full_name, home_team_id::VARCHAR)), ' .', '')
     AND translate(lower(away_team_name), ' .', '')
         = translate(lower(coalesce(a.full_name, visitor_team_id::VARCHAR)), ' .', '')
    WHERE is_first AND fetched_at <= commence_time
    QUALIFY row_number() OVER (
        PARTITION BY g.game_date, g.game_id ORDER BY fetched_at DESC, p.source_pos DESC
    ) = 1
), offers AS (
    SELECT source_pos, home_team,
           list_transform(bookmakers, lambda b: list_filter(b.markets, lambda m: m.key = 'spreads'))
               AS spreads,
           list_transform(bookmakers, lambda b: list_filter(b.markets, lambda m: m.key = 'totals'))
               AS totals
    FROM odds_events
), points AS (
    SELECT source_pos,
           list_filter(list_filter(spreads, lambda found: len(found) > 0)[1][-1].outcomes,
                       lambda o: o.name = home_team)[-1].point AS spread,
           list_filter(list_filter(totals, lambda found: len(found) > 0)[1][-1].outcomes,
                       lambda o: o.name = 'Over')[-1].point AS total
    FROM offers
)
SELECT game_date, game_id, home_team_id, visitor_team_id, polls, event_id, source_pos, fetched_at,
       home_moneyline, away_moneyline, fair_home_prob,
       if(isfinite(spread), spread, NULL) AS home_spread,
       if(isfinite(total), total, NULL) AS total_line
FROM matches JOIN points USING (source_pos)
