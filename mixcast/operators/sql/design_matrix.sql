-- Regressors per geo and week: Hill of median-scaled carryover per channel, scaled revenue, controls.
WITH p AS (SELECT *, row_number() OVER (PARTITION BY geo_id ORDER BY week) AS r FROM panel),
l AS (
  SELECT geo_id, r, 'tv' AS channel, CASE WHEN tv_spend IS NULL OR tv_spend < 0 THEN 0.0 ELSE tv_spend END AS x FROM p
  UNION ALL SELECT geo_id, r, 'facebook', CASE WHEN facebook_spend IS NULL OR facebook_spend < 0 THEN 0.0 ELSE facebook_spend END FROM p
  UNION ALL SELECT geo_id, r, 'search', CASE WHEN search_spend IS NULL OR search_spend < 0 THEN 0.0 ELSE search_spend END FROM p
  UNION ALL SELECT geo_id, r, 'ooh', CASE WHEN ooh_spend IS NULL OR ooh_spend < 0 THEN 0.0 ELSE ooh_spend END FROM p
  UNION ALL SELECT geo_id, r, 'print', CASE WHEN print_spend IS NULL OR print_spend < 0 THEN 0.0 ELSE print_spend END FROM p
), a AS (
  SELECT t.geo_id, t.r, t.channel, sum(pow(c.decay, t.r - s.r) * s.x) AS a
  FROM l t JOIN l s ON s.geo_id = t.geo_id AND s.channel = t.channel AND s.r <= t.r
  JOIN channels c ON c.channel = t.channel
  GROUP BY t.geo_id, t.r, t.channel
), m AS (
  SELECT geo_id, channel, coalesce(median(a) FILTER (WHERE a > 0), 1.0) AS m FROM a GROUP BY geo_id, channel
), h AS (
  SELECT a.geo_id, a.r, a.channel, (a.a / m.m) * (a.a / m.m) / (1 + (a.a / m.m) * (a.a / m.m)) AS h
  FROM a JOIN m ON m.geo_id = a.geo_id AND m.channel = a.channel
), sc AS (
  SELECT geo_id, CASE WHEN median(revenue) IS NULL OR median(revenue) = 0 THEN 1.0 ELSE median(revenue) END AS s
  FROM panel GROUP BY geo_id
)
SELECT p.geo_id, p.week, p.revenue / sc.s AS y,
  max(h.h) FILTER (WHERE h.channel = 'tv') AS h_tv,
  max(h.h) FILTER (WHERE h.channel = 'facebook') AS h_facebook,
  max(h.h) FILTER (WHERE h.channel = 'search') AS h_search,
  max(h.h) FILTER (WHERE h.channel = 'ooh') AS h_ooh,
  max(h.h) FILTER (WHERE h.channel = 'print') AS h_print,
  p.seasonality, p.trend, p.events
FROM p JOIN sc ON sc.geo_id = p.geo_id JOIN h ON h.geo_id = p.geo_id AND h.r = p.r
GROUP BY p.geo_id, p.week, p.revenue, sc.s, p.seasonality, p.trend, p.events
