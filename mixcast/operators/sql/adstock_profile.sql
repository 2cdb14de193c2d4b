-- Half-life and the first 20 lag weights of every channel decay in use or in the tuning grid.
WITH c AS (SELECT channel, decay FROM channels UNION SELECT channel, decay FROM search_grid)
SELECT channel, decay, CAST(lag AS INTEGER) AS lag,
  CASE WHEN decay = 0 THEN 0.0 WHEN decay = 1 THEN NULL ELSE ln(0.5) / ln(decay) END AS half_life,
  pow(decay, lag) AS weight
FROM c, range(0, 20) r(lag)
