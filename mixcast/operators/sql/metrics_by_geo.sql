-- Accuracy of each geo's stored model over its weeks with revenue and a prediction.
-- uses: predict_stored
WITH u AS (
  SELECT geo_id, revenue AS y, y_pred AS p, y_pred - revenue AS e,
    avg(revenue) OVER (PARTITION BY geo_id) AS my
  FROM predict_stored WHERE revenue IS NOT NULL AND y_pred IS NOT NULL
),
a AS (
  SELECT geo_id, count(*) AS n, sum(e * e) AS sse, sum((y - my) * (y - my)) AS sst,
    avg(abs(e / y)) FILTER (WHERE y <> 0) AS mape,
    avg(abs(e) / ((abs(y) + abs(p)) / 2)) FILTER (WHERE abs(y) + abs(p) <> 0) AS smape,
    sqrt(avg(e * e)) AS rmse, max(y) - min(y) AS rng
  FROM u GROUP BY geo_id
)
SELECT geo_id, n,
  round(CASE WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END, 4) AS r2,
  round(100 * coalesce(mape, 0), 2) AS mape,
  round(100 * coalesce(smape, 0), 2) AS smape,
  round(rmse, 0) AS rmse,
  round(CASE WHEN rng = 0 THEN 0.0 ELSE rmse / rng END, 4) AS nrmse
FROM a
