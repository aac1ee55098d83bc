SELECT response_id, fetched_at,
       CASE WHEN payload IS NULL THEN 'missing'
            WHEN NOT regexp_matches(payload, '^\s*\[') THEN 'not_an_array'
            WHEN NOT json_valid(payload) THEN 'malformed' END AS reason,
       payload
FROM odds_responses
WHERE reason IS NOT NULL
