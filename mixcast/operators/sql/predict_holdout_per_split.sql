-- Test-week predictions of the least-squares fit: with training scales and continued
-- carryover, and with carryover restarted at the test start and scales from the test rows.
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
  WHERE panel.geo_id IN (SELECT geo_id FROM cf)
), l AS (
  SELECT geo_id, r, split, 'tv' AS channel, CASE WHEN tv_spend IS NULL OR tv_spend < 0 THEN 0.0 ELSE tv_spend END AS x FROM p
  UNION ALL SELECT geo_id, r, split, 'facebook', CASE WHEN facebook_spend IS NULL OR facebook_spend < 0 THEN 0.0 ELSE facebook_spend END FROM p
  UNION ALL SELECT geo_id, r, split, 'search', CASE WHEN search_spend IS NULL OR search_spend < 0 THEN 0.0 ELSE search_spend END FROM p
  UNION ALL SELECT geo_id, r, split, 'ooh', CASE WHEN ooh_spend IS NULL OR ooh_spend < 0 THEN 0.0 ELSE ooh_spend END FROM p
  UNION ALL SELECT geo_id, r, split, 'print', CASE WHEN print_spend IS NULL OR print_spend < 0 THEN 0.0 ELSE print_spend END FROM p
), a AS (
  SELECT t.geo_id, t.r, t.channel,
    sum(pow(c.decay, t.r - s.r) * s.x) AS a,
    sum(pow(c.decay, t.r - s.r) * s.x) FILTER (WHERE s.split = 'test') AS a_test
  FROM l t JOIN l s ON s.geo_id = t.geo_id AND s.channel = t.channel AND s.r <= t.r
  JOIN channels c ON c.channel = t.channel
  WHERE t.split = 'test'
  GROUP BY t.geo_id, t.r, t.channel
), ts AS (
  SELECT geo_id, channel, coalesce(median(a_test) FILTER (WHERE a_test > 0), 1.0) AS scale FROM a GROUP BY geo_id, channel
), tr AS (
  SELECT geo_id, CASE WHEN median(revenue) IS NULL OR median(revenue) = 0 THEN 1.0 ELSE median(revenue) END AS scale_revenue
  FROM p WHERE split = 'test' GROUP BY geo_id
), h AS (
  SELECT a.geo_id, a.r,
    sum(CASE a.channel WHEN 'tv' THEN cf.b_tv WHEN 'facebook' THEN cf.b_facebook WHEN 'search' THEN cf.b_search
      WHEN 'ooh' THEN cf.b_ooh ELSE cf.b_print END
      * pow(a.a / CASE a.channel WHEN 'tv' THEN cf.s_tv WHEN 'facebook' THEN cf.s_facebook WHEN 'search' THEN cf.s_search
        WHEN 'ooh' THEN cf.s_ooh ELSE cf.s_print END, 2)
      / (1 + pow(a.a / CASE a.channel WHEN 'tv' THEN cf.s_tv WHEN 'facebook' THEN cf.s_facebook WHEN 'search' THEN cf.s_search
        WHEN 'ooh' THEN cf.s_ooh ELSE cf.s_print END, 2))) AS media,
    sum(CASE a.channel WHEN 'tv' THEN cf.b_tv WHEN 'facebook' THEN cf.b_facebook WHEN 'search' THEN cf.b_search
      WHEN 'ooh' THEN cf.b_ooh ELSE cf.b_print END
      * pow(a.a_test / ts.scale, 2) / (1 + pow(a.a_test / ts.scale, 2))) AS media_test
  FROM a JOIN cf ON cf.geo_id = a.geo_id JOIN ts ON ts.geo_id = a.geo_id AND ts.channel = a.channel
  GROUP BY a.geo_id, a.r
)
SELECT p.geo_id, p.week, p.revenue,
  (cf.intercept + h.media + cf.g_seasonality * p.seasonality + cf.g_trend * p.trend + cf.g_events * p.events) * cf.scale_revenue AS y_pred,
  (cf.intercept + h.media_test + cf.g_seasonality * p.seasonality + cf.g_trend * p.trend + cf.g_events * p.events) * tr.scale_revenue AS y_pred_per_split
FROM p JOIN cf ON cf.geo_id = p.geo_id JOIN h ON h.geo_id = p.geo_id AND h.r = p.r JOIN tr ON tr.geo_id = p.geo_id
WHERE p.split = 'test'
