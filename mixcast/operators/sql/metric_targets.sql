-- Accuracy targets per geo: R-squared 0.85, MAPE 15, NRMSE 0.15, and the relaxed R-squared 0.70.
-- uses: metrics_by_geo
SELECT geo_id, r2 >= 0.85 AS r2_ok, mape <= 15 AS mape_ok, nrmse <= 0.15 AS nrmse_ok,
  r2 >= 0.85 AND mape <= 15 AND nrmse <= 0.15 AS on_target, r2 >= 0.70 AS r2_ok_relaxed
FROM metrics_by_geo
