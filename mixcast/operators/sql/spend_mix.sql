-- Spend and share per channel, by market and over all markets (market NULL).
WITH l AS (
  SELECT market, 'tv' AS channel, coalesce(tv_spend, 0) AS s FROM panel
  UNION ALL SELECT market, 'facebook', coalesce(facebook_spend, 0) FROM panel
  UNION ALL SELECT market, 'search', coalesce(search_spend, 0) FROM panel
  UNION ALL SELECT market, 'ooh', coalesce(ooh_spend, 0) FROM panel
  UNION ALL SELECT market, 'print', coalesce(print_spend, 0) FROM panel
), g AS (
  SELECT market, channel, sum(s) AS spend FROM l GROUP BY market, channel
  UNION ALL SELECT NULL, channel, sum(s) FROM l GROUP BY channel
)
SELECT market, channel, spend,
  CASE WHEN sum(spend) OVER (PARTITION BY market) <> 0 THEN spend / sum(spend) OVER (PARTITION BY market) END AS share
FROM g
