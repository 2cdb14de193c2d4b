-- Per geo: parameters flagged by R-hat and by ESS, diverging draws where recorded, and the verdict.
-- uses: rhat, ess_bulk, divergences
WITH g AS (SELECT DISTINCT geo_id FROM posterior_draws),
r AS (SELECT geo_id, CAST(count(*) FILTER (WHERE flagged) AS INTEGER) AS n FROM rhat GROUP BY geo_id),
e AS (SELECT geo_id, CAST(count(*) FILTER (WHERE flagged) AS INTEGER) AS n FROM ess_bulk GROUP BY geo_id)
SELECT g.geo_id, r.n AS n_rhat_issues, e.n AS n_ess_issues, d.n_divergent,
  coalesce(r.n = 0 AND e.n = 0 AND coalesce(d.n_divergent, 0) = 0, false) AS converged
FROM g LEFT JOIN r ON r.geo_id = g.geo_id LEFT JOIN e ON e.geo_id = g.geo_id LEFT JOIN divergences d ON d.geo_id = g.geo_id
