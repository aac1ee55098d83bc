-- uses: staked_games
SELECT *, greatest(max(total_profit) OVER (ORDER BY game_date), 0) - total_profit AS drawdown
FROM (
    SELECT game_date, count(*) AS bets, sum(earned) AS profit,
           sum(sum(earned)) OVER (ORDER BY game_date) AS total_profit
    FROM staked_games WHERE is_bet GROUP BY game_date
)
