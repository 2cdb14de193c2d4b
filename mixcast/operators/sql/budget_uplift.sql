-- Revenue change from moving a geo's mean weekly spend to the floor-based allocation, linear in ROI.
-- uses: _accepted_requests, budget_with_floors
WITH cur AS (
  SELECT geo_id, 'tv' AS channel, avg(CASE WHEN tv_spend IS NULL OR tv_spend < 0 THEN 0.0 ELSE tv_spend END) AS current FROM panel GROUP BY geo_id
  UNION ALL SELECT geo_id, 'facebook', avg(CASE WHEN facebook_spend IS NULL OR facebook_spend < 0 THEN 0.0 ELSE facebook_spend END) FROM panel GROUP BY geo_id
  UNION ALL SELECT geo_id, 'search', avg(CASE WHEN search_spend IS NULL OR search_spend < 0 THEN 0.0 ELSE search_spend END) FROM panel GROUP BY geo_id
  UNION ALL SELECT geo_id, 'ooh', avg(CASE WHEN ooh_spend IS NULL OR ooh_spend < 0 THEN 0.0 ELSE ooh_spend END) FROM panel GROUP BY geo_id
  UNION ALL SELECT geo_id, 'print', avg(CASE WHEN print_spend IS NULL OR print_spend < 0 THEN 0.0 ELSE print_spend END) FROM panel GROUP BY geo_id
), t AS (
  SELECT a.request_id, a.total_budget, sum(c.current * w.roi) AS current_revenue, sum(w.allocation * w.roi) AS planned_revenue
  FROM _accepted_requests a JOIN budget_with_floors w ON w.request_id = a.request_id
  LEFT JOIN cur c ON c.geo_id = a.geo_id AND c.channel = w.channel
  WHERE a.geo_id IS NOT NULL
  GROUP BY a.request_id, a.total_budget
)
SELECT request_id, current_revenue, planned_revenue,
  CASE WHEN current_revenue <> 0 THEN 100 * (planned_revenue - current_revenue) / current_revenue END AS uplift_pct,
  CASE WHEN total_budget <> 0 THEN planned_revenue / total_budget END AS blended_roi
FROM t
