-- Mean spend per market and channel relative to the heaviest market.
WITH l AS (
  SELECT market, 'tv' AS channel, avg(tv_spend) AS mean_spend FROM panel GROUP BY market
  UNION ALL SELECT market, 'facebook', avg(facebook_spend) FROM panel GROUP BY market
  UNION ALL SELECT market, 'search', avg(search_spend) FROM panel GROUP BY market
  UNION ALL SELECT market, 'ooh', avg(ooh_spend) FROM panel GROUP BY market
  UNION ALL SELECT market, 'print', avg(print_spend) FROM panel GROUP BY market
)
SELECT market, channel, mean_spend,
  CASE WHEN max(mean_spend) OVER (PARTITION BY channel) <> 0 THEN mean_spend / max(mean_spend) OVER (PARTITION BY channel) END AS intensity
FROM l
