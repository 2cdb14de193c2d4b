-- ROI tier of each geo's channels; a missing ROI counts as 0.
-- uses: channel_roi
SELECT geo_id, channel, coalesce(roi, 0.0) AS roi,
  CASE WHEN coalesce(roi, 0.0) >= 2 THEN 'strong' WHEN coalesce(roi, 0.0) >= 1 THEN 'break_even' ELSE 'weak' END AS tier
FROM channel_roi
