WITH answers AS (
    SELECT response_id, from_json(payload, '[{
        "id": "VARCHAR", "commence_time": "VARCHAR", "home_team": "VARCHAR", "away_team": "VARCHAR",
        "bookmakers": [{"key": "VARCHAR", "markets": [{"key": "VARCHAR",
            "outcomes": [{"name": "VARCHAR", "price": "DOUBLE", "point": "DOUBLE"}]
        }]}]}]') AS listed
    FROM (SELECT response_id, if(json_valid(payload), payload, '[]') AS payload FROM odds_responses)
), games AS (
    SELECT response_id, unnest(listed) AS e, generate_subscripts(listed, 1) AS event_pos
    FROM answers
), books AS (
    SELECT *, unnest(e.bookmakers) AS b, generate_subscripts(e.bookmakers, 1) AS book_pos FROM games
), offers AS (
    SELECT *, unnest(b.markets) AS m, generate_subscripts(b.markets, 1) AS market_pos FROM books
), prices AS (
    SELECT *, unnest(m.outcomes) AS o, generate_subscripts(m.outcomes, 1) AS outcome_pos FROM offers
)
SELECT response_id, event_pos::INT AS event_pos, book_pos::INT AS book_pos,
       market_pos::INT AS market_pos, outcome_pos::INT AS outcome_pos, e.id AS event_id,
       try_cast(e.commence_time AS TIMESTAMPTZ) AS commence_time, e.home_team, e.away_team,
       b.key AS bookmaker, m.key AS market, o.name AS outcome_name, o.price, o.point
FROM prices
WHERE o IS NOT NULL
