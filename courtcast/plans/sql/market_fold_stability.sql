-- uses: market_fold_metrics
SELECT count(*)::INT AS folds, avg(accuracy) AS mean_accuracy, avg(log_loss) AS mean_log_loss,
       avg(roc_auc) AS mean_roc_auc, avg(avg_prob) AS mean_avg_prob, avg(std_prob) AS mean_std_prob,
       stddev_samp(accuracy) AS std_accuracy, stddev_samp(log_loss) AS std_log_loss
FROM market_fold_metrics
