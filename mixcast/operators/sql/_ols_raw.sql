-- Least squares per geo on its training weeks: centred normal equations solved by
-- Gauss-Jordan elimination; coefficients as solved, then the scales.
-- uses: temporal_split
WITH p AS (
  SELECT panel.*, s.split, row_number() OVER (PARTITION BY panel.geo_id ORDER BY panel.week) AS r
  FROM panel JOIN temporal_split s ON s.geo_id = panel.geo_id AND s.week = panel.week
), l AS (
  SELECT geo_id, r, split, 'tv' AS channel, CASE WHEN tv_spend IS NULL OR tv_spend < 0 THEN 0.0 ELSE tv_spend END AS x FROM p
  UNION ALL SELECT geo_id, r, split, 'facebook', CASE WHEN facebook_spend IS NULL OR facebook_spend < 0 THEN 0.0 ELSE facebook_spend END FROM p
  UNION ALL SELECT geo_id, r, split, 'search', CASE WHEN search_spend IS NULL OR search_spend < 0 THEN 0.0 ELSE search_spend END FROM p
  UNION ALL SELECT geo_id, r, split, 'ooh', CASE WHEN ooh_spend IS NULL OR ooh_spend < 0 THEN 0.0 ELSE ooh_spend END FROM p
  UNION ALL SELECT geo_id, r, split, 'print', CASE WHEN print_spend IS NULL OR print_spend < 0 THEN 0.0 ELSE print_spend END FROM p
), a AS (
  SELECT t.geo_id, t.r, t.split, t.channel, sum(pow(c.decay, t.r - s.r) * s.x) AS a
  FROM l t JOIN l s ON s.geo_id = t.geo_id AND s.channel = t.channel AND s.r <= t.r
  JOIN channels c ON c.channel = t.channel
  GROUP BY t.geo_id, t.r, t.split, t.channel
), sc AS (
  SELECT geo_id, channel, coalesce(median(a) FILTER (WHERE split = 'train' AND a > 0), 1.0) AS scale FROM a GROUP BY geo_id, channel
), rs AS (
  SELECT geo_id, CASE WHEN median(revenue) FILTER (WHERE split = 'train') IS NULL
    OR median(revenue) FILTER (WHERE split = 'train') = 0 THEN 1.0
    ELSE median(revenue) FILTER (WHERE split = 'train') END AS scale_revenue
  FROM p GROUP BY geo_id
), h AS (
  SELECT a.geo_id, a.r, a.channel, (a.a / sc.scale) * (a.a / sc.scale) / (1 + (a.a / sc.scale) * (a.a / sc.scale)) AS h
  FROM a JOIN sc ON sc.geo_id = a.geo_id AND sc.channel = a.channel
), rows AS (
  SELECT p.geo_id, p.r, p.revenue / rs.scale_revenue AS y,
    max(h.h) FILTER (WHERE h.channel = 'tv') AS x0, max(h.h) FILTER (WHERE h.channel = 'facebook') AS x1,
    max(h.h) FILTER (WHERE h.channel = 'search') AS x2, max(h.h) FILTER (WHERE h.channel = 'ooh') AS x3,
    max(h.h) FILTER (WHERE h.channel = 'print') AS x4, p.seasonality AS x5, p.trend AS x6, p.events AS x7
  FROM p JOIN rs ON rs.geo_id = p.geo_id JOIN h ON h.geo_id = p.geo_id AND h.r = p.r
  WHERE p.split = 'train'
  GROUP BY p.geo_id, p.r, p.revenue, rs.scale_revenue, p.seasonality, p.trend, p.events
), used AS (
  SELECT * FROM rows WHERE y IS NOT NULL AND x0 IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL
    AND x4 IS NOT NULL AND x5 IS NOT NULL AND x6 IS NOT NULL AND x7 IS NOT NULL
), long AS (
  SELECT geo_id, r, 0 AS k, x0 AS v FROM used UNION ALL SELECT geo_id, r, 1, x1 FROM used
  UNION ALL SELECT geo_id, r, 2, x2 FROM used UNION ALL SELECT geo_id, r, 3, x3 FROM used
  UNION ALL SELECT geo_id, r, 4, x4 FROM used UNION ALL SELECT geo_id, r, 5, x5 FROM used
  UNION ALL SELECT geo_id, r, 6, x6 FROM used UNION ALL SELECT geo_id, r, 7, x7 FROM used
  UNION ALL SELECT geo_id, r, 8, y FROM used
), n AS (SELECT geo_id, count(*) AS n FROM used GROUP BY geo_id HAVING count(*) >= 9),
cen AS (
  SELECT l.geo_id, l.r, l.k, l.v - avg(l.v) OVER (PARTITION BY l.geo_id, l.k) AS c, avg(l.v) OVER (PARTITION BY l.geo_id, l.k) AS mean
  FROM long l WHERE l.geo_id IN (SELECT geo_id FROM n)
), aug AS (
  SELECT a.geo_id, a.k AS i, b.k AS j, sum(a.c * b.c) AS v
  FROM cen a JOIN cen b ON b.geo_id = a.geo_id AND b.r = a.r
  WHERE a.k < 8 GROUP BY a.geo_id, a.k, b.k
), solved AS (
  WITH RECURSIVE gj(step, geo_id, i, j, v) AS (
    SELECT 0, geo_id, i, j, v FROM aug
    UNION ALL
    SELECT step + 1, geo_id, i, j,
      CASE WHEN i = step THEN v / pv ELSE v - col * prow / pv END
    FROM (
      SELECT step, geo_id, i, j, v,
        max(v) FILTER (WHERE i = step AND j = step) OVER (PARTITION BY geo_id) AS pv,
        max(v) FILTER (WHERE j = step) OVER (PARTITION BY geo_id, i) AS col,
        max(v) FILTER (WHERE i = step) OVER (PARTITION BY geo_id, j) AS prow
      FROM gj WHERE step < 8
    )
  )
  SELECT geo_id, i, v AS slope FROM gj WHERE step = 8 AND j = 8
), means AS (SELECT DISTINCT geo_id, k, mean FROM cen),
coef AS (
  SELECT s.geo_id, s.i, s.slope FROM solved s
  UNION ALL
  SELECT s.geo_id, -1, max(my.mean) - sum(mx.mean * s.slope)
  FROM solved s JOIN means mx ON mx.geo_id = s.geo_id AND mx.k = s.i
  JOIN means my ON my.geo_id = s.geo_id AND my.k = 8
  GROUP BY s.geo_id
), named AS (
  SELECT geo_id, CASE i WHEN -1 THEN 'intercept' WHEN 0 THEN 'beta_tv' WHEN 1 THEN 'beta_facebook' WHEN 2 THEN 'beta_search'
    WHEN 3 THEN 'beta_ooh' WHEN 4 THEN 'beta_print' WHEN 5 THEN 'gamma_seasonality' WHEN 6 THEN 'gamma_trend'
    ELSE 'gamma_events' END AS param, slope AS value
  FROM coef
)
SELECT geo_id, param, value FROM named
UNION ALL SELECT geo_id, 'scale_revenue', scale_revenue FROM rs WHERE geo_id IN (SELECT geo_id FROM n)
UNION ALL SELECT geo_id, 'scale_' || channel, scale FROM sc WHERE geo_id IN (SELECT geo_id FROM n)
