-- Predicted revenue of every week of every geo under its stored model.
WITH d AS (SELECT DISTINCT * FROM model_params),
v AS (SELECT geo_id, max(model_version) AS mv FROM d GROUP BY geo_id),
w AS (
  SELECT d.geo_id, d.model_version, max(trained_at) AS trained_at, max(method) AS method,
  max(value) FILTER (WHERE param = 'intercept') AS intercept,
  max(value) FILTER (WHERE param = 'beta_tv') AS beta_tv,
  max(value) FILTER (WHERE param = 'beta_facebook') AS beta_facebook,
  max(value) FILTER (WHERE param = 'beta_search') AS beta_search,
  max(value) FILTER (WHERE param = 'beta_ooh') AS beta_ooh,
  max(value) FILTER (WHERE param = 'beta_print') AS beta_print,
  max(value) FILTER (WHERE param = 'gamma_seasonality') AS gamma_seasonality,
  max(value) FILTER (WHERE param = 'gamma_trend') AS gamma_trend,
  max(value) FILTER (WHERE param = 'gamma_events') AS gamma_events,
  max(value) FILTER (WHERE param = 'sigma') AS sigma,
  max(value) FILTER (WHERE param = 'scale_revenue') AS scale_revenue,
  max(value) FILTER (WHERE param = 'scale_tv') AS scale_tv,
  max(value) FILTER (WHERE param = 'scale_facebook') AS scale_facebook,
  max(value) FILTER (WHERE param = 'scale_search') AS scale_search,
  max(value) FILTER (WHERE param = 'scale_ooh') AS scale_ooh,
  max(value) FILTER (WHERE param = 'scale_print') AS scale_print,
  max(value) FILTER (WHERE param = 'decay_tv') AS decay_tv,
  max(value) FILTER (WHERE param = 'decay_facebook') AS decay_facebook,
  max(value) FILTER (WHERE param = 'decay_search') AS decay_search,
  max(value) FILTER (WHERE param = 'decay_ooh') AS decay_ooh,
  max(value) FILTER (WHERE param = 'decay_print') AS decay_print
  FROM d JOIN v ON d.geo_id = v.geo_id AND d.model_version = v.mv
  GROUP BY d.geo_id, d.model_version
),
m AS (SELECT * FROM w WHERE intercept IS NOT NULL AND beta_tv IS NOT NULL AND beta_facebook IS NOT NULL AND beta_search IS NOT NULL AND beta_ooh IS NOT NULL AND beta_print IS NOT NULL AND gamma_seasonality IS NOT NULL AND gamma_trend IS NOT NULL AND gamma_events IS NOT NULL AND scale_revenue IS NOT NULL AND scale_tv IS NOT NULL AND scale_facebook IS NOT NULL AND scale_search IS NOT NULL AND scale_ooh IS NOT NULL AND scale_print IS NOT NULL AND decay_tv IS NOT NULL AND decay_facebook IS NOT NULL AND decay_search IS NOT NULL AND decay_ooh IS NOT NULL AND decay_print IS NOT NULL),
p AS (
  SELECT panel.*, row_number() OVER (PARTITION BY panel.geo_id ORDER BY week) AS r
  FROM panel WHERE geo_id IN (SELECT geo_id FROM m)
),
l AS (
  SELECT geo_id, r, 'tv' AS channel, CASE WHEN tv_spend IS NULL OR isnan(tv_spend) OR tv_spend < 0 THEN 0.0 ELSE tv_spend END AS x FROM p
  UNION ALL SELECT geo_id, r, 'facebook' AS channel, CASE WHEN facebook_spend IS NULL OR isnan(facebook_spend) OR facebook_spend < 0 THEN 0.0 ELSE facebook_spend END AS x FROM p
  UNION ALL SELECT geo_id, r, 'search' AS channel, CASE WHEN search_spend IS NULL OR isnan(search_spend) OR search_spend < 0 THEN 0.0 ELSE search_spend END AS x FROM p
  UNION ALL SELECT geo_id, r, 'ooh' AS channel, CASE WHEN ooh_spend IS NULL OR isnan(ooh_spend) OR ooh_spend < 0 THEN 0.0 ELSE ooh_spend END AS x FROM p
  UNION ALL SELECT geo_id, r, 'print' AS channel, CASE WHEN print_spend IS NULL OR isnan(print_spend) OR print_spend < 0 THEN 0.0 ELSE print_spend END AS x FROM p
),
a AS (
  SELECT t.geo_id, t.r, t.channel, sum(pow(CASE t.channel WHEN 'tv' THEN m.decay_tv WHEN 'facebook' THEN m.decay_facebook WHEN 'search' THEN m.decay_search WHEN 'ooh' THEN m.decay_ooh WHEN 'print' THEN m.decay_print END, t.r - s.r) * s.x) AS a
  FROM l t JOIN l s ON s.geo_id = t.geo_id AND s.channel = t.channel AND s.r <= t.r
  JOIN m ON m.geo_id = t.geo_id
  GROUP BY t.geo_id, t.r, t.channel
),
h AS (
  SELECT a.geo_id, a.r, a.channel,
    CASE WHEN (CASE a.channel WHEN 'tv' THEN m.scale_tv WHEN 'facebook' THEN m.scale_facebook WHEN 'search' THEN m.scale_search WHEN 'ooh' THEN m.scale_ooh WHEN 'print' THEN m.scale_print END) <> 0 THEN a.a / (CASE a.channel WHEN 'tv' THEN m.scale_tv WHEN 'facebook' THEN m.scale_facebook WHEN 'search' THEN m.scale_search WHEN 'ooh' THEN m.scale_ooh WHEN 'print' THEN m.scale_print END) END AS z,
    CASE a.channel WHEN 'tv' THEN m.beta_tv WHEN 'facebook' THEN m.beta_facebook WHEN 'search' THEN m.beta_search WHEN 'ooh' THEN m.beta_ooh WHEN 'print' THEN m.beta_print END AS beta
  FROM a JOIN m ON m.geo_id = a.geo_id
),
media AS (
  SELECT geo_id, r, sum(beta * (z * z) / (1 + z * z)) AS media FROM h GROUP BY geo_id, r
)
SELECT p.geo_id, p.week, p.revenue,
  (m.intercept + media.media + m.gamma_seasonality * p.seasonality + m.gamma_trend * p.trend
   + m.gamma_events * p.events) * m.scale_revenue AS y_pred
FROM p JOIN m ON m.geo_id = p.geo_id JOIN media ON media.geo_id = p.geo_id AND media.r = p.r
