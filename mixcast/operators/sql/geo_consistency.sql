-- Geos whose accuracy is far below the other geos of their market, beside their ROI range.
-- uses: metrics_by_geo, channel_roi
WITH g AS (SELECT geo_id, max(market) AS market FROM panel GROUP BY geo_id),
m AS (SELECT x.*, g.market FROM metrics_by_geo x JOIN g ON g.geo_id = x.geo_id),
s AS (
  SELECT market, avg(r2) AS mr, stddev_samp(r2) AS sr, avg(mape) AS mm, stddev_samp(mape) AS sm
  FROM m GROUP BY market
), r AS (SELECT geo_id, avg(roi) AS roi_mean, min(roi) AS roi_min, max(roi) AS roi_max FROM channel_roi GROUP BY geo_id)
SELECT m.geo_id, m.market, m.r2, m.mape,
  coalesce(m.r2 < s.mr - 2 * s.sr, false) AS low_r2,
  coalesce(m.mape > s.mm + 2 * s.sm, false) AS high_mape,
  coalesce(m.r2 < s.mr - 2 * s.sr, false) OR coalesce(m.mape > s.mm + 2 * s.sm, false) AS needs_review,
  r.roi_mean, r.roi_min, r.roi_max
FROM m JOIN s ON s.market = m.market LEFT JOIN r ON r.geo_id = m.geo_id
