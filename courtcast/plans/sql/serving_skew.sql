-- uses: slate_replay, feature_table
WITH features AS (
    SELECT unnest([
       'power_diff', 'matchup_diff', 'efg_diff_roll', 'tov_diff_roll', 'reb_diff_roll',
       'pace_diff', 'rest_diff', 'schedule_diff', 'points_form_diff', 'reb_form_diff',
       'off_form_diff', 'def_form_diff', 'momentum_diff']) AS feature
), trained AS (
    UNPIVOT feature_table ON COLUMNS('_diff') INTO NAME feature VALUE training
), served AS (
    UNPIVOT slate_replay ON COLUMNS('_diff') INTO NAME feature VALUE serving
), paired AS (
    SELECT feature, training, serving
    FROM served JOIN trained USING (feature, game_id, game_date)
    WHERE has_history AND team_id_home = home_team_id AND team_id_away = visitor_team_id
)
SELECT feature, count(training) AS pairs, avg(training) AS mean_training,
       avg(serving) AS mean_serving, avg(abs(training - serving)) AS mean_abs_gap,
       max(abs(training - serving)) AS max_abs_gap
FROM features LEFT JOIN paired USING (feature)
GROUP BY feature
