-- Mean, lowest and highest geo ROI per channel, with the best and worst channel.
-- uses: channel_roi
WITH a AS (
  SELECT channel, count(*) AS n_geos, avg(roi) AS mean_roi, min(roi) AS min_roi, max(roi) AS max_roi,
    CASE channel WHEN 'tv' THEN 0 WHEN 'facebook' THEN 1 WHEN 'search' THEN 2 WHEN 'ooh' THEN 3 ELSE 4 END AS pos
  FROM channel_roi WHERE roi IS NOT NULL GROUP BY channel
)
SELECT channel, n_geos, mean_roi, min_roi, max_roi,
  row_number() OVER (ORDER BY mean_roi DESC, pos) = 1 AS is_best,
  row_number() OVER (ORDER BY mean_roi ASC, pos) = 1 AS is_worst
FROM a
