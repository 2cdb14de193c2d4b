-- Per geo: the least-squares fit on training weeks scores the test weeks (training
-- scales, carryover continued); test accuracy and the best channel by training ROI.
-- uses: fit_ols, temporal_split
WITH cf AS (
  SELECT geo_id,
    max(value) FILTER (WHERE param = 'intercept') AS intercept,
    max(value) FILTER (WHERE param = 'beta_tv') AS b_tv, max(value) FILTER (WHERE param = 'beta_facebook') AS b_facebook,
    max(value) FILTER (WHERE param = 'beta_search') AS b_search, max(value) FILTER (WHERE param = 'beta_ooh') AS b_ooh,
    max(value) FILTER (WHERE param = 'beta_print') AS b_print,
    max(value) FILTER (WHERE param = 'gamma_seasonality') AS g_seasonality, max(value) FILTER (WHERE param = 'gamma_trend') AS g_trend,
    max(value) FILTER (WHERE param = 'gamma_events') AS g_events, max(value) FILTER (WHERE param = 'scale_revenue') AS scale_revenue,
    max(value) FILTER (WHERE param = 'scale_tv') AS s_tv, max(value) FILTER (WHERE param = 'scale_facebook') AS s_facebook,
    max(value) FILTER (WHERE param = 'scale_search') AS s_search, max(value) FILTER (WHERE param = 'scale_ooh') AS s_ooh,
    max(value) FILTER (WHERE param = 'scale_print') AS s_print
  FROM fit_ols GROUP BY geo_id
), p AS (
  SELECT panel.*, s.split, row_number() OVER (PARTITION BY panel.geo_id ORDER BY panel.week) AS r
  FROM panel JOIN temporal_split s ON s.geo_id = panel.geo_id AND s.week = panel.week
), l AS (
  SELECT geo_id, r, 'tv' AS channel, CASE WHEN tv_spend IS NULL OR tv_spend < 0 THEN 0.0 ELSE tv_spend END AS x FROM p
  UNION ALL SELECT geo_id, r, 'facebook', CASE WHEN facebook_spend IS NULL OR facebook_spend < 0 THEN 0.0 ELSE facebook_spend END FROM p
  UNION ALL SELECT geo_id, r, 'search', CASE WHEN search_spend IS NULL OR search_spend < 0 THEN 0.0 ELSE search_spend END FROM p
  UNION ALL SELECT geo_id, r, 'ooh', CASE WHEN ooh_spend IS NULL OR ooh_spend < 0 THEN 0.0 ELSE ooh_spend END FROM p
  UNION ALL SELECT geo_id, r, 'print', CASE WHEN print_spend IS NULL OR print_spend < 0 THEN 0.0 ELSE print_spend END FROM p
), a AS (
  SELECT t.geo_id, t.r, t.channel, max(t.x) AS x, sum(pow(c.decay, t.r - s.r) * s.x) AS a
  FROM l t JOIN l s ON s.geo_id = t.geo_id AND s.channel = t.channel AND s.r <= t.r
  JOIN channels c ON c.channel = t.channel
  WHERE t.geo_id IN (SELECT geo_id FROM cf)
  GROUP BY t.geo_id, t.r, t.channel
), h AS (
  SELECT a.geo_id, a.r, a.channel, a.x,
    CASE a.channel WHEN 'tv' THEN cf.b_tv WHEN 'facebook' THEN cf.b_facebook WHEN 'search' THEN cf.b_search
      WHEN 'ooh' THEN cf.b_ooh ELSE cf.b_print END AS beta,
    a.a / CASE a.channel WHEN 'tv' THEN cf.s_tv WHEN 'facebook' THEN cf.s_facebook WHEN 'search' THEN cf.s_search
      WHEN 'ooh' THEN cf.s_ooh ELSE cf.s_print END AS z,
    cf.scale_revenue
  FROM a JOIN cf ON cf.geo_id = a.geo_id
), media AS (
  SELECT geo_id, r, sum(beta * z * z / (1 + z * z)) AS media FROM h GROUP BY geo_id, r
), pred AS (
  SELECT p.geo_id, p.split, p.revenue,
    (cf.intercept + m.media + cf.g_seasonality * p.seasonality + cf.g_trend * p.trend + cf.g_events * p.events) * cf.scale_revenue AS y_pred
  FROM p JOIN cf ON cf.geo_id = p.geo_id JOIN media m ON m.geo_id = p.geo_id AND m.r = p.r
), u AS (
  SELECT geo_id, revenue AS y, y_pred AS pr, y_pred - revenue AS e, avg(revenue) OVER (PARTITION BY geo_id) AS my
  FROM pred WHERE split = 'test' AND revenue IS NOT NULL AND y_pred IS NOT NULL
), acc AS (
  SELECT geo_id, count(*) AS n, sum(e * e) AS sse, sum((y - my) * (y - my)) AS sst,
    avg(abs(e / y)) FILTER (WHERE y <> 0) AS mape, sqrt(avg(e * e)) AS rmse, max(y) - min(y) AS rng
  FROM u GROUP BY geo_id
), roi AS (
  SELECT h.geo_id, h.channel,
    CASE WHEN sum(h.x) <> 0 THEN sum(h.beta * h.z * h.z / (1 + h.z * h.z) * h.scale_revenue) / sum(h.x) END AS roi
  FROM h JOIN p ON p.geo_id = h.geo_id AND p.r = h.r WHERE p.split = 'train' GROUP BY h.geo_id, h.channel
), best AS (
  SELECT geo_id, channel, roi FROM (
    SELECT *, row_number() OVER (PARTITION BY geo_id ORDER BY roi DESC,
      CASE channel WHEN 'tv' THEN 0 WHEN 'facebook' THEN 1 WHEN 'search' THEN 2 WHEN 'ooh' THEN 3 ELSE 4 END) AS k
    FROM roi WHERE roi IS NOT NULL
  ) WHERE k = 1
), g AS (SELECT geo_id, max(market) AS market FROM panel GROUP BY geo_id),
j AS (
  SELECT g.geo_id, g.market, cf.geo_id IS NOT NULL AND coalesce(acc.n, 0) > 0 AS ok, acc.*, best.channel, best.roi
  FROM g LEFT JOIN cf ON cf.geo_id = g.geo_id LEFT JOIN acc ON acc.geo_id = g.geo_id LEFT JOIN best ON best.geo_id = g.geo_id
)
SELECT geo_id, market, CASE WHEN ok THEN 'ok' ELSE 'error' END AS status,
  CASE WHEN ok THEN CASE WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END END AS r2,
  CASE WHEN ok THEN 100 * coalesce(mape, 0) END AS mape,
  CASE WHEN ok THEN rmse END AS rmse,
  CASE WHEN ok THEN CASE WHEN rng = 0 THEN 0.0 ELSE rmse / rng END END AS nrmse,
  CASE WHEN ok THEN channel END AS best_channel,
  CASE WHEN ok THEN roi END AS best_roi
FROM j
