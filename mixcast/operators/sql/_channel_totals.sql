-- Per geo and channel, unrounded: the geo's market, its weeks, cleaned spend and contribution.
-- uses: _stored_models, _hill_terms
WITH g AS (
  SELECT geo_id, max(market) AS market, count(*) AS n_weeks FROM panel
  WHERE geo_id IN (SELECT geo_id FROM _stored_models) GROUP BY geo_id
)
SELECT t.geo_id, g.market, g.n_weeks, t.channel,
  sum(t.x) AS total_spend,
  sum(t.beta * (t.z * t.z) / (1 + t.z * t.z) * t.scale_revenue) AS total_contribution
FROM _hill_terms t JOIN g ON g.geo_id = t.geo_id
GROUP BY t.geo_id, g.market, g.n_weeks, t.channel
