-- Coefficient of variation of geo mean revenue within each market.
WITH g AS (SELECT market, geo_id, avg(revenue) AS m FROM panel GROUP BY market, geo_id HAVING avg(revenue) IS NOT NULL),
a AS (SELECT market, count(*) AS geos, avg(m) AS mean_of_means, stddev_samp(m) AS sd FROM g GROUP BY market)
SELECT market, geos, mean_of_means,
  CASE WHEN geos >= 2 AND mean_of_means <> 0 THEN sd / mean_of_means END AS cv,
  coalesce(CASE WHEN geos >= 2 AND mean_of_means <> 0 THEN sd / mean_of_means END < 1.5, false) AS passed
FROM a
