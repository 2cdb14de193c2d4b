-- Accepted budget requests once each, with their share bounds.
-- uses: budget_request_intake
SELECT DISTINCT r.request_id, i.market, r.geo_id, r.total_budget, r.min_share, r.max_share
FROM budget_requests r JOIN budget_request_intake i ON i.request_id = r.request_id
WHERE i.status = 'accepted'
