-- Per geo and parameter: mean, sample sd, 94% highest-density interval, R-hat and ESS;
-- converged per geo when every parameter has R-hat < 1.01 and ESS > 400.
-- uses: rhat, ess_bulk
WITH o AS (
  SELECT geo_id, param, value,
    row_number() OVER (PARTITION BY geo_id, param ORDER BY value) - 1 AS j,
    count(*) OVER (PARTITION BY geo_id, param) AS n
  FROM posterior_draws
), w AS (
  SELECT a.geo_id, a.param, a.j, a.value AS low, b.value AS high,
    row_number() OVER (PARTITION BY a.geo_id, a.param ORDER BY b.value - a.value, a.j) AS pick
  FROM o a JOIN o b ON b.geo_id = a.geo_id AND b.param = a.param AND b.j = a.j + CAST(floor(0.94 * a.n) AS BIGINT)
), m AS (
  SELECT geo_id, param, avg(value) AS mean, stddev_samp(value) AS sd FROM posterior_draws GROUP BY geo_id, param
), j AS (
  SELECT m.*, w.low AS hdi_low, w.high AS hdi_high, r.rhat, e.ess,
    coalesce(r.rhat < 1.01 AND e.ess > 400, false) AS ok
  FROM m JOIN w ON w.geo_id = m.geo_id AND w.param = m.param AND w.pick = 1
  LEFT JOIN rhat r ON r.geo_id = m.geo_id AND r.param = m.param
  LEFT JOIN ess_bulk e ON e.geo_id = m.geo_id AND e.param = m.param
)
SELECT geo_id, param, mean, sd, hdi_low, hdi_high, rhat, ess, bool_and(ok) OVER (PARTITION BY geo_id) AS converged
FROM j
