-- Completeness of each geo's imported draws and sampler flags.
WITH d AS (
  SELECT geo_id, count(DISTINCT chain) AS n_chains, count(DISTINCT draw) AS n_draws,
    count(DISTINCT param) AS n_params, count(*) AS n_cells,
    count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS bad,
    count(DISTINCT param) FILTER (WHERE param IN ('intercept', 'beta_tv', 'beta_facebook', 'beta_search', 'beta_ooh',
      'beta_print', 'gamma_seasonality', 'gamma_trend', 'gamma_events', 'sigma')) AS known
  FROM posterior_draws GROUP BY geo_id
), pairs AS (SELECT DISTINCT geo_id, chain, draw FROM posterior_draws),
s AS (
  SELECT t.geo_id, count(*) AS rows, count(DISTINCT (t.chain, t.draw)) AS npairs,
    count(*) FILTER (WHERE p.geo_id IS NULL) AS unmatched, bool_and(t.diverging IS NOT NULL) AS flagged
  FROM draw_stats t LEFT JOIN pairs p ON p.geo_id = t.geo_id AND p.chain = t.chain AND p.draw = t.draw
  GROUP BY t.geo_id
), g AS (SELECT geo_id FROM d UNION SELECT geo_id FROM s)
SELECT g.geo_id, CAST(coalesce(d.n_chains, 0) AS INTEGER) AS n_chains, CAST(coalesce(d.n_draws, 0) AS INTEGER) AS n_draws,
  CAST(coalesce(d.n_params, 0) AS INTEGER) AS n_params, coalesce(d.n_cells, 0) AS n_cells,
  coalesce(d.n_cells = d.n_chains * d.n_draws * d.n_params AND d.known = 10 AND d.bad = 0
    AND s.rows = d.n_chains * d.n_draws AND s.npairs = d.n_chains * d.n_draws AND s.unmatched = 0, false) AS complete,
  coalesce(s.flagged, false) AS has_divergence_flag
FROM g LEFT JOIN d ON d.geo_id = g.geo_id LEFT JOIN s ON s.geo_id = g.geo_id
