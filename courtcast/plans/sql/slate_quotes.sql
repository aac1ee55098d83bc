-- Every pair of a game of the day and a usable poll of the day whose names match.
-- uses: daily_slate, live_odds_cache
SELECT game_id, o.*
FROM daily_slate
JOIN live_odds_cache o
  ON translate(lower(home_team_name), ' .', '') = translate(lower(home_market_name), ' .', '')
 AND translate(lower(away_team_name), ' .', '') = translate(lower(away_market_name), ' .', '')
