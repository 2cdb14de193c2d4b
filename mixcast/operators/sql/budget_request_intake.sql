-- Budget requests once each, with the first status that applies.
WITH r AS (SELECT DISTINCT request_id, market, geo_id, total_budget, min_share, max_share FROM budget_requests)
SELECT request_id, upper(trim(market)) AS market, geo_id, total_budget,
  CASE
    WHEN total_budget IS NULL OR total_budget <= 0 THEN 'bad_budget'
    WHEN upper(trim(market)) NOT IN (SELECT market FROM markets) THEN 'unknown_market'
    WHEN (min_share IS NOT NULL OR max_share IS NOT NULL) AND (
      NOT (0 <= coalesce(min_share, 0) AND coalesce(min_share, 0) <= coalesce(max_share, 1) AND coalesce(max_share, 1) <= 1)
      OR 5 * coalesce(min_share, 0) > 1) THEN 'bad_bounds'
    ELSE 'accepted'
  END AS status
FROM r
