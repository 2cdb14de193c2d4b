-- Each channel's floor share of the budget plus the rest in proportion to ROI (missing ROI counts as 1).
-- uses: _accepted_requests, _request_roi
WITH f AS (
  SELECT a.request_id, a.total_budget AS b, c.channel, c.floor_share AS floor, coalesce(r.roi, 1.0) AS roi
  FROM _accepted_requests a CROSS JOIN channels c
  LEFT JOIN _request_roi r ON r.request_id = a.request_id AND r.channel = c.channel
), s AS (
  SELECT *, b * (1 - sum(floor) OVER (PARTITION BY request_id)) AS rest, sum(roi) OVER (PARTITION BY request_id) AS sr FROM f
)
SELECT request_id, channel, roi,
  CASE WHEN rest < 0 THEN b / 5 ELSE floor * b + rest * (CASE WHEN sr = 0 THEN 0.2 ELSE roi / sr END) END AS allocation
FROM s
