-- Channel ROI across posterior draws: mean, median, 3rd and 97th percentiles and population spread.
-- uses: _stored_models, _hill_terms
WITH t AS (
  SELECT geo_id, channel, sum(x) AS spend, sum(z * z / (1 + z * z)) AS sh, max(scale_revenue) AS sr
  FROM _hill_terms WHERE geo_id IN (SELECT geo_id FROM posterior_draws) GROUP BY geo_id, channel
), d AS (
  SELECT p.geo_id, substr(p.param, 6) AS channel, p.chain, p.draw, p.value AS beta FROM posterior_draws p
  WHERE p.param IN ('beta_tv', 'beta_facebook', 'beta_search', 'beta_ooh', 'beta_print')
), r AS (
  SELECT d.geo_id, d.channel, CASE WHEN t.spend > 0 THEN d.beta * t.sr * t.sh / t.spend END AS roi
  FROM d JOIN t ON t.geo_id = d.geo_id AND t.channel = d.channel
)
SELECT geo_id, channel, avg(roi) AS mean, quantile_cont(roi, 0.5) AS median, quantile_cont(roi, 0.03) AS lower,
  quantile_cont(roi, 0.97) AS upper, stddev_pop(roi) AS std
FROM r GROUP BY geo_id, channel
