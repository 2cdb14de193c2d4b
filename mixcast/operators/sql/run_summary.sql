-- Per market and over all markets: ok and failed geos, mean accuracy, geos on target, best geo.
-- uses: train_all_geos
WITH t AS (SELECT *, status = 'ok' AS ok FROM train_all_geos),
per AS (
  SELECT market, count(*) FILTER (WHERE ok) AS n_ok, count(*) FILTER (WHERE NOT ok) AS n_error,
    avg(r2) FILTER (WHERE ok) AS mean_r2, avg(mape) FILTER (WHERE ok) AS mean_mape,
    count(*) FILTER (WHERE ok AND r2 >= 0.85 AND mape <= 15 AND nrmse <= 0.15) AS n_on_target
  FROM t GROUP BY GROUPING SETS ((market), ())
), b AS (
  SELECT market, geo_id FROM (
    SELECT market, geo_id, row_number() OVER (PARTITION BY market ORDER BY r2 DESC, geo_id) AS k FROM t WHERE ok AND r2 IS NOT NULL
  ) WHERE k = 1
  UNION ALL
  SELECT NULL, geo_id FROM (
    SELECT geo_id, row_number() OVER (ORDER BY r2 DESC, geo_id) AS k FROM t WHERE ok AND r2 IS NOT NULL
  ) WHERE k = 1
)
SELECT per.market, per.n_ok, per.n_error, per.mean_r2, per.mean_mape, per.n_on_target, b.geo_id AS best_geo
FROM per LEFT JOIN b ON b.market IS NOT DISTINCT FROM per.market
