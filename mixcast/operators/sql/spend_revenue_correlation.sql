-- Pearson correlation of weekly spend with revenue per geo and channel.
WITH l AS (
  SELECT geo_id, 'tv' AS channel, tv_spend AS x, revenue AS y FROM panel
  UNION ALL SELECT geo_id, 'facebook', facebook_spend, revenue FROM panel
  UNION ALL SELECT geo_id, 'search', search_spend, revenue FROM panel
  UNION ALL SELECT geo_id, 'ooh', ooh_spend, revenue FROM panel
  UNION ALL SELECT geo_id, 'print', print_spend, revenue FROM panel
), s AS (
  SELECT geo_id, channel, count(*) AS n, covar_samp(x, y) AS c, stddev_samp(x) AS sx, stddev_samp(y) AS sy
  FROM l WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY geo_id, channel
)
SELECT geo_id, channel, n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN c / (sx * sy) END AS correlation FROM s
