-- Mean weekly contribution of base and each channel per geo, and its share of their total.
-- uses: contributions
WITH a AS (
  SELECT geo_id, component, avg(value) AS mean_weekly FROM contributions
  WHERE component IN ('base', 'tv', 'facebook', 'search', 'ooh', 'print') GROUP BY geo_id, component
)
SELECT geo_id, component, mean_weekly,
  CASE WHEN sum(mean_weekly) OVER (PARTITION BY geo_id) <> 0 THEN mean_weekly / sum(mean_weekly) OVER (PARTITION BY geo_id) END AS share
FROM a
