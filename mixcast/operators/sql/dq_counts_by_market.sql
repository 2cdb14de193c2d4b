-- Rows, geos and weeks per geo for each market.
WITH g AS (SELECT market, geo_id, count(*) AS weeks FROM panel GROUP BY market, geo_id)
SELECT market, sum(weeks) AS rows, count(*) AS geos, CAST(min(weeks) AS INTEGER) AS min_weeks,
  CAST(max(weeks) AS INTEGER) AS max_weeks, count(*) FILTER (WHERE weeks = 208) AS full_geos,
  count(*) FILTER (WHERE weeks = 208) = count(*) AS passed
FROM g GROUP BY market
