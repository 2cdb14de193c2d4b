-- ROI-proportional budget shares clipped to the request's bounds and renormalised once.
-- uses: _accepted_requests, _request_roi
WITH k AS (
  SELECT a.request_id, r.channel, r.roi, a.total_budget,
    coalesce(a.min_share, 0.05) AS lo, coalesce(a.max_share, 0.60) AS hi
  FROM _request_roi r JOIN _accepted_requests a ON a.request_id = r.request_id
  WHERE r.roi IS NOT NULL AND r.roi > 0
), c AS (
  SELECT *, least(greatest(roi / sum(roi) OVER (PARTITION BY request_id), lo), hi) AS clipped FROM k
), w AS (
  SELECT *, clipped / sum(clipped) OVER (PARTITION BY request_id) AS w2 FROM c
)
SELECT request_id, channel, roi, round(w2 * total_budget, 2) AS budget, round(100 * w2, 1) AS pct,
  lo <= w2 AND w2 <= hi AS within_bounds
FROM w
