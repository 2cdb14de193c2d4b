-- Per geo and expanding fold: least squares on the fold's training rows (scales from
-- them), scoring of the block that follows with carryover continued; test accuracy.
-- uses: walk_forward_folds
WITH p AS (SELECT panel.*, row_number() OVER (PARTITION BY geo_id ORDER BY week) AS r FROM panel),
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
  WHERE t.geo_id IN (SELECT geo_id FROM walk_forward_folds)
  GROUP BY t.geo_id, t.r, t.channel
), fr AS (
  SELECT f.geo_id, f.fold, f.split, p.r, p.revenue, p.seasonality, p.trend, p.events
  FROM walk_forward_folds f JOIN p ON p.geo_id = f.geo_id AND p.week = f.week
), sc AS (
  SELECT fr.geo_id, fr.fold, a.channel, coalesce(median(a.a) FILTER (WHERE fr.split = 'train' AND a.a > 0), 1.0) AS scale
  FROM fr JOIN a ON a.geo_id = fr.geo_id AND a.r = fr.r GROUP BY fr.geo_id, fr.fold, a.channel
), rs AS (
  SELECT geo_id, fold, CASE WHEN median(revenue) FILTER (WHERE split = 'train') IS NULL
    OR median(revenue) FILTER (WHERE split = 'train') = 0 THEN 1.0
    ELSE median(revenue) FILTER (WHERE split = 'train') END AS scale_revenue
  FROM fr GROUP BY geo_id, fold
), h AS (
  SELECT fr.geo_id, fr.fold, fr.r, a.channel, (a.a / sc.scale) * (a.a / sc.scale) / (1 + (a.a / sc.scale) * (a.a / sc.scale)) AS h
  FROM fr JOIN a ON a.geo_id = fr.geo_id AND a.r = fr.r
  JOIN sc ON sc.geo_id = fr.geo_id AND sc.fold = fr.fold AND sc.channel = a.channel
), rows AS (
  SELECT fr.geo_id, fr.fold, fr.r, fr.split, fr.revenue, rs.scale_revenue, fr.revenue / rs.scale_revenue AS y,
    max(h.h) FILTER (WHERE h.channel = 'tv') AS x0, max(h.h) FILTER (WHERE h.channel = 'facebook') AS x1,
    max(h.h) FILTER (WHERE h.channel = 'search') AS x2, max(h.h) FILTER (WHERE h.channel = 'ooh') AS x3,
    max(h.h) FILTER (WHERE h.channel = 'print') AS x4, fr.seasonality AS x5, fr.trend AS x6, fr.events AS x7
  FROM fr JOIN rs ON rs.geo_id = fr.geo_id AND rs.fold = fr.fold
  JOIN h ON h.geo_id = fr.geo_id AND h.fold = fr.fold AND h.r = fr.r
  GROUP BY fr.geo_id, fr.fold, fr.r, fr.split, fr.revenue, rs.scale_revenue, fr.seasonality, fr.trend, fr.events
), used AS (
  SELECT * FROM rows WHERE split = 'train' AND y IS NOT NULL AND x0 IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL
    AND x3 IS NOT NULL AND x4 IS NOT NULL AND x5 IS NOT NULL AND x6 IS NOT NULL AND x7 IS NOT NULL
), long AS (
  SELECT geo_id, fold, r, 0 AS k, x0 AS v FROM used UNION ALL SELECT geo_id, fold, r, 1, x1 FROM used
  UNION ALL SELECT geo_id, fold, r, 2, x2 FROM used UNION ALL SELECT geo_id, fold, r, 3, x3 FROM used
  UNION ALL SELECT geo_id, fold, r, 4, x4 FROM used UNION ALL SELECT geo_id, fold, r, 5, x5 FROM used
  UNION ALL SELECT geo_id, fold, r, 6, x6 FROM used UNION ALL SELECT geo_id, fold, r, 7, x7 FROM used
  UNION ALL SELECT geo_id, fold, r, 8, y FROM used
), n AS (SELECT geo_id, fold FROM used GROUP BY geo_id, fold HAVING count(*) >= 9),
cen AS (
  SELECT l.geo_id, l.fold, l.r, l.k, l.v - avg(l.v) OVER (PARTITION BY l.geo_id, l.fold, l.k) AS c,
    avg(l.v) OVER (PARTITION BY l.geo_id, l.fold, l.k) AS mean
  FROM long l JOIN n ON n.geo_id = l.geo_id AND n.fold = l.fold
), aug AS (
  SELECT a.geo_id, a.fold, a.k AS i, b.k AS j, sum(a.c * b.c) AS v
  FROM cen a JOIN cen b ON b.geo_id = a.geo_id AND b.fold = a.fold AND b.r = a.r
  WHERE a.k < 8 GROUP BY a.geo_id, a.fold, a.k, b.k
), solved AS (
  WITH RECURSIVE gj(step, geo_id, fold, i, j, v) AS (
    SELECT 0, geo_id, fold, i, j, v FROM aug
    UNION ALL
    SELECT step + 1, geo_id, fold, i, j, CASE WHEN i = step THEN v / pv ELSE v - col * prow / pv END
    FROM (
      SELECT step, geo_id, fold, i, j, v,
        max(v) FILTER (WHERE i = step AND j = step) OVER (PARTITION BY geo_id, fold) AS pv,
        max(v) FILTER (WHERE j = step) OVER (PARTITION BY geo_id, fold, i) AS col,
        max(v) FILTER (WHERE i = step) OVER (PARTITION BY geo_id, fold, j) AS prow
      FROM gj WHERE step < 8
    )
  )
  SELECT geo_id, fold, i, v AS slope FROM gj WHERE step = 8 AND j = 8
), means AS (SELECT DISTINCT geo_id, fold, k, mean FROM cen),
coef AS (
  SELECT s.geo_id, s.fold, s.i, CASE WHEN s.i <= 4 THEN greatest(s.slope, 0.0) ELSE s.slope END AS b FROM solved s
  UNION ALL
  SELECT s.geo_id, s.fold, -1, greatest(max(my.mean) - sum(mx.mean * s.slope), 0.0)
  FROM solved s JOIN means mx ON mx.geo_id = s.geo_id AND mx.fold = s.fold AND mx.k = s.i
  JOIN means my ON my.geo_id = s.geo_id AND my.fold = s.fold AND my.k = 8
  GROUP BY s.geo_id, s.fold
), pred AS (
  SELECT rows.geo_id, rows.fold, rows.revenue,
    (max(c.b) FILTER (WHERE c.i = -1) + sum(c.b * CASE c.i WHEN 0 THEN rows.x0 WHEN 1 THEN rows.x1 WHEN 2 THEN rows.x2
      WHEN 3 THEN rows.x3 WHEN 4 THEN rows.x4 WHEN 5 THEN rows.x5 WHEN 6 THEN rows.x6 WHEN 7 THEN rows.x7 END) FILTER (WHERE c.i >= 0))
      * rows.scale_revenue AS y_pred
  FROM rows JOIN coef c ON c.geo_id = rows.geo_id AND c.fold = rows.fold
  WHERE rows.split = 'test'
  GROUP BY rows.geo_id, rows.fold, rows.r, rows.revenue, rows.scale_revenue
), u AS (
  SELECT geo_id, fold, revenue AS y, y_pred AS p, y_pred - revenue AS e, avg(revenue) OVER (PARTITION BY geo_id, fold) AS my
  FROM pred WHERE revenue IS NOT NULL AND y_pred IS NOT NULL
), acc AS (
  SELECT geo_id, fold, sum(e * e) AS sse, sum((y - my) * (y - my)) AS sst,
    avg(abs(e / y)) FILTER (WHERE y <> 0) AS mape,
    avg(abs(e) / ((abs(y) + abs(p)) / 2)) FILTER (WHERE abs(y) + abs(p) <> 0) AS smape,
    sqrt(avg(e * e)) AS rmse, max(y) - min(y) AS rng
  FROM u GROUP BY geo_id, fold
), sizes AS (
  SELECT geo_id, fold, CAST(count(*) FILTER (WHERE split = 'train') AS INTEGER) AS n_train,
    CAST(count(*) FILTER (WHERE split = 'test') AS INTEGER) AS n_test
  FROM walk_forward_folds GROUP BY geo_id, fold
)
SELECT s.geo_id, s.fold, s.n_train, s.n_test, CASE WHEN n.geo_id IS NOT NULL THEN 'ok' ELSE 'error' END AS status,
  CASE WHEN n.geo_id IS NOT NULL THEN CASE WHEN acc.sst = 0 THEN (CASE WHEN acc.sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - acc.sse / acc.sst END END AS r2,
  CASE WHEN n.geo_id IS NOT NULL AND acc.geo_id IS NOT NULL THEN 100 * coalesce(acc.mape, 0) END AS mape,
  CASE WHEN n.geo_id IS NOT NULL AND acc.geo_id IS NOT NULL THEN 100 * coalesce(acc.smape, 0) END AS smape,
  CASE WHEN n.geo_id IS NOT NULL THEN acc.rmse END AS rmse,
  CASE WHEN n.geo_id IS NOT NULL AND acc.geo_id IS NOT NULL THEN CASE WHEN acc.rng = 0 THEN 0.0 ELSE acc.rmse / acc.rng END END AS nrmse
FROM sizes s LEFT JOIN n ON n.geo_id = s.geo_id AND n.fold = s.fold
LEFT JOIN acc ON acc.geo_id = s.geo_id AND acc.fold = s.fold
