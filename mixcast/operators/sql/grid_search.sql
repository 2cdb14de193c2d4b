-- Held-out accuracy of every tuning candidate for every geo: the candidate's carryover
-- decays and Hill shape, least squares on the training weeks, scoring of the test
-- weeks with training scales and continued carryover.
-- uses: temporal_split
WITH cand AS (SELECT config_id, channel, decay, hill_s FROM search_grid),
p AS (
  SELECT panel.*, s.split, row_number() OVER (PARTITION BY panel.geo_id ORDER BY panel.week) AS r
  FROM panel JOIN temporal_split s ON s.geo_id = panel.geo_id AND s.week = panel.week
), l AS (
  SELECT geo_id, r, split, 'tv' AS channel, CASE WHEN tv_spend IS NULL OR tv_spend < 0 THEN 0.0 ELSE tv_spend END AS x FROM p
  UNION ALL SELECT geo_id, r, split, 'facebook', CASE WHEN facebook_spend IS NULL OR facebook_spend < 0 THEN 0.0 ELSE facebook_spend END FROM p
  UNION ALL SELECT geo_id, r, split, 'search', CASE WHEN search_spend IS NULL OR search_spend < 0 THEN 0.0 ELSE search_spend END FROM p
  UNION ALL SELECT geo_id, r, split, 'ooh', CASE WHEN ooh_spend IS NULL OR ooh_spend < 0 THEN 0.0 ELSE ooh_spend END FROM p
  UNION ALL SELECT geo_id, r, split, 'print', CASE WHEN print_spend IS NULL OR print_spend < 0 THEN 0.0 ELSE print_spend END FROM p
), pairs AS (SELECT DISTINCT channel, decay FROM cand),
a AS (
  SELECT t.geo_id, t.r, t.split, t.channel, d.decay, sum(pow(d.decay, t.r - s.r) * s.x) AS a
  FROM l t JOIN l s ON s.geo_id = t.geo_id AND s.channel = t.channel AND s.r <= t.r
  JOIN pairs d ON d.channel = t.channel
  GROUP BY t.geo_id, t.r, t.split, t.channel, d.decay
), sc AS (
  SELECT geo_id, channel, decay, coalesce(median(a) FILTER (WHERE split = 'train' AND a > 0), 1.0) AS scale
  FROM a GROUP BY geo_id, channel, decay
), rs AS (
  SELECT geo_id, CASE WHEN median(revenue) FILTER (WHERE split = 'train') IS NULL
    OR median(revenue) FILTER (WHERE split = 'train') = 0 THEN 1.0
    ELSE median(revenue) FILTER (WHERE split = 'train') END AS scale_revenue
  FROM p GROUP BY geo_id
), h AS (
  SELECT a.geo_id, a.r, c.config_id, a.channel,
    pow(a.a / sc.scale, c.hill_s) / (1 + pow(a.a / sc.scale, c.hill_s)) AS h
  FROM a JOIN cand c ON c.channel = a.channel AND c.decay = a.decay
  JOIN sc ON sc.geo_id = a.geo_id AND sc.channel = a.channel AND sc.decay = a.decay
), rows AS (
  SELECT p.geo_id, h.config_id, p.r, p.split, p.revenue, rs.scale_revenue, p.revenue / rs.scale_revenue AS y,
    max(h.h) FILTER (WHERE h.channel = 'tv') AS x0, max(h.h) FILTER (WHERE h.channel = 'facebook') AS x1,
    max(h.h) FILTER (WHERE h.channel = 'search') AS x2, max(h.h) FILTER (WHERE h.channel = 'ooh') AS x3,
    max(h.h) FILTER (WHERE h.channel = 'print') AS x4, p.seasonality AS x5, p.trend AS x6, p.events AS x7
  FROM p JOIN rs ON rs.geo_id = p.geo_id JOIN h ON h.geo_id = p.geo_id AND h.r = p.r
  GROUP BY p.geo_id, h.config_id, p.r, p.split, p.revenue, rs.scale_revenue, p.seasonality, p.trend, p.events
), usable AS (
  SELECT * FROM rows WHERE y IS NOT NULL AND x0 IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL
    AND x3 IS NOT NULL AND x4 IS NOT NULL AND x5 IS NOT NULL AND x6 IS NOT NULL AND x7 IS NOT NULL
), used AS (SELECT * FROM usable WHERE split = 'train'),
long AS (
  SELECT geo_id, config_id, r, 0 AS k, x0 AS v FROM used UNION ALL SELECT geo_id, config_id, r, 1, x1 FROM used
  UNION ALL SELECT geo_id, config_id, r, 2, x2 FROM used UNION ALL SELECT geo_id, config_id, r, 3, x3 FROM used
  UNION ALL SELECT geo_id, config_id, r, 4, x4 FROM used UNION ALL SELECT geo_id, config_id, r, 5, x5 FROM used
  UNION ALL SELECT geo_id, config_id, r, 6, x6 FROM used UNION ALL SELECT geo_id, config_id, r, 7, x7 FROM used
  UNION ALL SELECT geo_id, config_id, r, 8, y FROM used
), n AS (SELECT geo_id, config_id FROM used GROUP BY geo_id, config_id HAVING count(*) >= 9),
cen AS (
  SELECT l.geo_id, l.config_id, l.r, l.k, l.v - avg(l.v) OVER (PARTITION BY l.geo_id, l.config_id, l.k) AS c,
    avg(l.v) OVER (PARTITION BY l.geo_id, l.config_id, l.k) AS mean
  FROM long l JOIN n ON n.geo_id = l.geo_id AND n.config_id = l.config_id
), aug AS (
  SELECT a.geo_id, a.config_id, a.k AS i, b.k AS j, sum(a.c * b.c) AS v
  FROM cen a JOIN cen b ON b.geo_id = a.geo_id AND b.config_id = a.config_id AND b.r = a.r
  WHERE a.k < 8 GROUP BY a.geo_id, a.config_id, a.k, b.k
), solved AS (
  WITH RECURSIVE gj(step, geo_id, config_id, i, j, v) AS (
    SELECT 0, geo_id, config_id, i, j, v FROM aug
    UNION ALL
    SELECT step + 1, geo_id, config_id, i, j, CASE WHEN i = step THEN v / pv ELSE v - col * prow / pv END
    FROM (
      SELECT step, geo_id, config_id, i, j, v,
        max(v) FILTER (WHERE i = step AND j = step) OVER (PARTITION BY geo_id, config_id) AS pv,
        max(v) FILTER (WHERE j = step) OVER (PARTITION BY geo_id, config_id, i) AS col,
        max(v) FILTER (WHERE i = step) OVER (PARTITION BY geo_id, config_id, j) AS prow
      FROM gj WHERE step < 8
    )
  )
  SELECT geo_id, config_id, i, v AS slope FROM gj WHERE step = 8 AND j = 8
), means AS (SELECT DISTINCT geo_id, config_id, k, mean FROM cen),
coef AS (
  SELECT s.geo_id, s.config_id, s.i, CASE WHEN s.i <= 4 THEN greatest(s.slope, 0.0) ELSE s.slope END AS b FROM solved s
  UNION ALL
  SELECT s.geo_id, s.config_id, -1, greatest(max(my.mean) - sum(mx.mean * s.slope), 0.0)
  FROM solved s JOIN means mx ON mx.geo_id = s.geo_id AND mx.config_id = s.config_id AND mx.k = s.i
  JOIN means my ON my.geo_id = s.geo_id AND my.config_id = s.config_id AND my.k = 8
  GROUP BY s.geo_id, s.config_id
), pred AS (
  SELECT u.geo_id, u.config_id, u.revenue,
    (max(c.b) FILTER (WHERE c.i = -1) + sum(c.b * CASE c.i WHEN 0 THEN u.x0 WHEN 1 THEN u.x1 WHEN 2 THEN u.x2
      WHEN 3 THEN u.x3 WHEN 4 THEN u.x4 WHEN 5 THEN u.x5 WHEN 6 THEN u.x6 WHEN 7 THEN u.x7 END) FILTER (WHERE c.i >= 0))
      * u.scale_revenue AS y_pred
  FROM usable u JOIN coef c ON c.geo_id = u.geo_id AND c.config_id = u.config_id
  WHERE u.split = 'test'
  GROUP BY u.geo_id, u.config_id, u.r, u.revenue, u.scale_revenue
), e AS (
  SELECT geo_id, config_id, revenue AS y, y_pred - revenue AS e, avg(revenue) OVER (PARTITION BY geo_id, config_id) AS my
  FROM pred
), acc AS (
  SELECT geo_id, config_id, CASE WHEN sum((y - my) * (y - my)) = 0 THEN (CASE WHEN sum(e * e) = 0 THEN 1.0 ELSE 0.0 END)
      ELSE 1 - sum(e * e) / sum((y - my) * (y - my)) END AS r2,
    100 * coalesce(avg(abs(e / y)) FILTER (WHERE y <> 0), 0) AS mape,
    CASE WHEN max(y) - min(y) = 0 THEN 0.0 ELSE sqrt(avg(e * e)) / (max(y) - min(y)) END AS nrmse
  FROM e GROUP BY geo_id, config_id
), fitted AS (SELECT DISTINCT geo_id, config_id FROM coef),
gc AS (SELECT g.geo_id, c.config_id FROM (SELECT DISTINCT geo_id FROM panel) g, (SELECT DISTINCT config_id FROM cand) c)
SELECT gc.geo_id, CAST(gc.config_id AS INTEGER) AS config_id,
  CASE WHEN f.geo_id IS NULL THEN 'error' ELSE 'ok' END AS status, acc.r2, acc.mape, acc.nrmse
FROM gc LEFT JOIN fitted f ON f.geo_id = gc.geo_id AND f.config_id = gc.config_id
LEFT JOIN acc ON acc.geo_id = gc.geo_id AND acc.config_id = gc.config_id
