-- Pooled correlation of spend with revenue per market and channel; positive passes.
WITH l AS (
  SELECT market, 'tv' AS channel, tv_spend AS x, revenue AS y FROM panel
  UNION ALL SELECT market, 'facebook', facebook_spend, revenue FROM panel
  UNION ALL SELECT market, 'search', search_spend, revenue FROM panel
  UNION ALL SELECT market, 'ooh', ooh_spend, revenue FROM panel
  UNION ALL SELECT market, 'print', print_spend, revenue FROM panel
), s AS (
  SELECT market, channel, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
    covar_samp(x, y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS c,
    stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS sx,
    stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS sy
  FROM l GROUP BY market, channel
), r AS (
  SELECT market, channel, n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN c / (sx * sy) END AS correlation FROM s
)
SELECT market, channel, n, correlation, coalesce(correlation > 0, false) AS passed FROM r
