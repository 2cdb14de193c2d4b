-- Diverging draws per geo where the flag was recorded.
SELECT geo_id, count(*) AS n_draws,
  CASE WHEN count(diverging) = count(*) THEN count(*) FILTER (WHERE diverging) END AS n_divergent,
  CASE WHEN count(diverging) = count(*) THEN round(100.0 * count(*) FILTER (WHERE diverging) / count(*), 4) END AS pct,
  CASE WHEN count(diverging) = count(*) THEN count(*) FILTER (WHERE diverging) > 0 END AS any_divergent
FROM draw_stats GROUP BY geo_id
