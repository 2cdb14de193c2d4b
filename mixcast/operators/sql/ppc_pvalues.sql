-- Posterior predictive p-values of the mean and spread of each geo's weekly revenue.
WITH y AS (
  SELECT s.geo_id, s.week, p.revenue AS y FROM (SELECT DISTINCT geo_id, week FROM ppc_samples) s
  JOIN panel p USING (geo_id, week) WHERE p.revenue IS NOT NULL
), reps AS (SELECT r.* FROM ppc_samples r JOIN y USING (geo_id, week)),
obs AS (SELECT geo_id, avg(y) AS mean_observed, stddev_pop(y) AS std_observed FROM y GROUP BY geo_id),
wk AS (
  SELECT geo_id, week, stddev_pop(y_rep) AS sd, quantile_cont(y_rep, 0.03) AS p3, quantile_cont(y_rep, 0.97) AS p97
  FROM reps GROUP BY geo_id, week
), cov AS (
  SELECT wk.geo_id, avg(wk.sd) AS std_ppc, 100 * avg(CASE WHEN wk.p3 <= y.y AND y.y <= wk.p97 THEN 1.0 ELSE 0.0 END) AS coverage_94
  FROM wk JOIN y USING (geo_id, week) GROUP BY wk.geo_id
), per_rep AS (
  SELECT geo_id, chain, draw, avg(y_rep) AS m, stddev_pop(y_rep) AS s FROM reps GROUP BY geo_id, chain, draw
), pv AS (
  SELECT r.geo_id, avg(CASE WHEN r.m >= o.mean_observed THEN 1.0 ELSE 0.0 END) AS p_mean,
    avg(CASE WHEN r.s >= o.std_observed THEN 1.0 ELSE 0.0 END) AS p_std
  FROM per_rep r JOIN obs o USING (geo_id) GROUP BY r.geo_id
), mp AS (SELECT geo_id, avg(y_rep) AS mean_ppc FROM reps GROUP BY geo_id)
SELECT o.geo_id, o.mean_observed, o.std_observed, mp.mean_ppc, cov.std_ppc, cov.coverage_94, pv.p_mean, pv.p_std,
  cov.coverage_94 < 80 OR pv.p_mean < 0.05 OR pv.p_mean > 0.95 OR pv.p_std < 0.05 OR pv.p_std > 0.95 AS warn
FROM obs o JOIN cov USING (geo_id) JOIN pv USING (geo_id) JOIN mp USING (geo_id)
