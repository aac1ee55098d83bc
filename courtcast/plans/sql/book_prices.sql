-- Both winner prices of every bookmaker in every poll, and whether it is the first to offer them.
WITH books AS (
    SELECT * EXCLUDE (bookmakers), unnest(bookmakers) AS book,
           generate_subscripts(bookmakers, 1) AS place
    FROM odds_events
), offers AS (
    SELECT *, list_filter(book.markets, lambda m: m.key = 'h2h')[-1].outcomes AS outcomes,
           place = min(place) OVER (PARTITION BY source_pos) AS is_first
    FROM books
    WHERE len(list_filter(book.markets, lambda m: m.key = 'h2h')) > 0
), prices AS (
    SELECT *, list_filter(outcomes, lambda o: o.name = home_team)[-1].price AS h,
           list_filter(outcomes, lambda o: o.name = away_team AND o.name <> home_team)[-1].price
               AS a
    FROM offers
), implied AS (
    SELECT *, if(h > 0, 100, abs(h)) / (abs(h) + 100) AS home_share,
           if(a > 0, 100, abs(a)) / (abs(a) + 100) AS away_share
    FROM prices WHERE isfinite(h) AND isfinite(a)
)
SELECT source_pos, event_id, fetched_at, commence_time, is_first,
       home_team AS home_team_name, away_team AS away_team_name,
       h AS home_moneyline, a AS away_moneyline,
       home_share / nullif(home_share + away_share, 0) AS fair_home_prob,
       away_share / nullif(home_share + away_share, 0) AS fair_away_prob
FROM implied
