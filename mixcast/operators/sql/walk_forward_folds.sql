-- Expanding folds: 5 splits after a minimum of 100 training rows.
WITH r AS (
  SELECT geo_id, week,
    row_number() OVER (PARTITION BY geo_id ORDER BY week) AS r,
    (count(*) OVER (PARTITION BY geo_id) - 100) // 5 AS step
  FROM panel
), f AS (
  SELECT r.*, fold FROM r, range(1, 6) t(fold) WHERE step > 0
)
SELECT geo_id, CAST(fold AS INTEGER) AS fold, week,
  CASE WHEN r <= 100 + (fold - 1) * step THEN 'train' ELSE 'test' END AS split
FROM f WHERE r <= 100 + fold * step
