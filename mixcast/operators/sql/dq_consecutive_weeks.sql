-- Gaps inside each geo's run of weeks.
SELECT geo_id, min(week) AS first_week, max(week) AS last_week, CAST(count(*) AS INTEGER) AS n_weeks,
  CAST(max(week) - min(week) + 1 - count(*) AS INTEGER) AS gaps, max(week) - min(week) + 1 - count(*) = 0 AS passed
FROM panel GROUP BY geo_id
