-- Each geo's latest stored model, one wide row, complete models only.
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
m AS (SELECT * FROM w WHERE intercept IS NOT NULL AND beta_tv IS NOT NULL AND beta_facebook IS NOT NULL AND beta_search IS NOT NULL AND beta_ooh IS NOT NULL AND beta_print IS NOT NULL AND gamma_seasonality IS NOT NULL AND gamma_trend IS NOT NULL AND gamma_events IS NOT NULL AND scale_revenue IS NOT NULL AND scale_tv IS NOT NULL AND scale_facebook IS NOT NULL AND scale_search IS NOT NULL AND scale_ooh IS NOT NULL AND scale_print IS NOT NULL AND decay_tv IS NOT NULL AND decay_facebook IS NOT NULL AND decay_search IS NOT NULL AND decay_ooh IS NOT NULL AND decay_print IS NOT NULL)
SELECT * FROM m
