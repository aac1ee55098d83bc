-- uses: priced_games
SELECT data_split, least(floor(10 * market_prob), 9)::INT AS band, count(*) AS games,
       avg(market_prob) AS avg_prob, avg(home_win) AS win_rate, avg_prob - win_rate AS gap
FROM priced_games
GROUP BY data_split, band
