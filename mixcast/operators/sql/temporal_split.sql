-- The last max(1, floor(0.2 n)) rows of each geo are test.
WITH r AS (
  SELECT geo_id, week,
    row_number() OVER (PARTITION BY geo_id ORDER BY week) AS r,
    count(*) OVER (PARTITION BY geo_id) AS n
  FROM panel
)
SELECT geo_id, week, CASE WHEN r > n - greatest(1, floor(n * 0.2)) THEN 'test' ELSE 'train' END AS split FROM r
