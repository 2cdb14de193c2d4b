-- Sample variance of revenue per geo; positive passes.
SELECT geo_id, count(revenue) AS n,
  CASE WHEN count(revenue) >= 2 THEN var_samp(revenue) END AS var_revenue,
  coalesce(CASE WHEN count(revenue) >= 2 THEN var_samp(revenue) END > 0, false) AS passed
FROM panel GROUP BY geo_id
