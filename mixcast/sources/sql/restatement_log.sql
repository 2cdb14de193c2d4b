-- Restated keys: first and last version of each (geo_id, week) with two or more loads.
WITH versions AS (
  SELECT DISTINCT geo_id, week, loaded_at,
    CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue
  FROM geo_weeks
), ranked AS (
  SELECT *,
    count(*) OVER (PARTITION BY geo_id, week) AS versions,
    row_number() OVER (PARTITION BY geo_id, week ORDER BY loaded_at) AS up,
    row_number() OVER (PARTITION BY geo_id, week ORDER BY loaded_at DESC) AS down
  FROM versions
)
SELECT f.geo_id, f.week, CAST(f.versions AS INTEGER) AS versions,
  f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at,
  f.revenue AS first_revenue, l.revenue AS last_revenue,
  l.revenue - f.revenue AS revenue_change
FROM ranked f JOIN ranked l ON f.geo_id = l.geo_id AND f.week = l.week
WHERE f.up = 1 AND l.down = 1 AND f.versions >= 2
