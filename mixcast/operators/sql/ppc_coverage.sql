-- Coverage of actual weekly revenue by posterior predictive bands, per geo.
WITH w AS (
  SELECT geo_id, week, avg(y_rep) AS m,
    quantile_cont(y_rep, 0.03) AS p3, quantile_cont(y_rep, 0.97) AS p97,
    quantile_cont(y_rep, 0.25) AS p25, quantile_cont(y_rep, 0.75) AS p75
  FROM ppc_samples GROUP BY geo_id, week
), j AS (
  SELECT w.*, p.revenue AS y FROM w JOIN panel p USING (geo_id, week) WHERE p.revenue IS NOT NULL
)
SELECT geo_id, count(*) AS n_weeks,
  100 * avg(CASE WHEN p3 <= y AND y <= p97 THEN 1.0 ELSE 0.0 END) AS coverage_94,
  100 * avg(CASE WHEN p25 <= y AND y <= p75 THEN 1.0 ELSE 0.0 END) AS coverage_50,
  avg(abs(y - m)) AS mae,
  100 * avg(abs(y - m) / (CASE WHEN y = 0 THEN 1 ELSE y END)) AS mape
FROM j GROUP BY geo_id
