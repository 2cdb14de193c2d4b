-- Per geo: ok and failed folds, and mean and sample sd of r2, MAPE and NRMSE over the ok folds.
-- uses: walk_forward_backtest
SELECT geo_id, count(*) FILTER (WHERE status = 'ok') AS n_ok, count(*) FILTER (WHERE status <> 'ok') AS n_error,
  avg(r2) FILTER (WHERE status = 'ok') AS mean_r2, stddev_samp(r2) FILTER (WHERE status = 'ok') AS sd_r2,
  avg(mape) FILTER (WHERE status = 'ok') AS mean_mape, stddev_samp(mape) FILTER (WHERE status = 'ok') AS sd_mape,
  avg(nrmse) FILTER (WHERE status = 'ok') AS mean_nrmse, stddev_samp(nrmse) FILTER (WHERE status = 'ok') AS sd_nrmse
FROM walk_forward_backtest GROUP BY geo_id
