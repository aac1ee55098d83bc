-- uses: training_set
WITH cells AS (
    UNPIVOT training_set ON COLUMNS('_diff|market_prob') INTO NAME feature VALUE amount
), moments AS (
    SELECT feature, avg(amount) AS mean,
           CASE WHEN min(amount) = max(amount) THEN 1 ELSE stddev_pop(amount) END AS deviation
    FROM cells WHERE data_split = 'train' GROUP BY feature
), scaled AS (
    SELECT log_id_home, log_id_away, odds_id, game_id, data_split, feature,
           (amount - mean) / deviation AS amount
    FROM cells JOIN moments USING (feature)
)
PIVOT scaled ON feature IN (
       'power_diff', 'matchup_diff', 'efg_diff_roll', 'tov_diff_roll', 'reb_diff_roll',
       'pace_diff', 'rest_diff', 'schedule_diff', 'points_form_diff', 'reb_form_diff',
       'off_form_diff', 'def_form_diff', 'momentum_diff', 'market_prob')
USING first(amount)
