-- Summary statistics per market and numeric column, exact quartiles.
WITH l AS (
  SELECT market, 'revenue' AS column_name, revenue AS v FROM panel
  UNION ALL SELECT market, 'tv_spend', tv_spend FROM panel
  UNION ALL SELECT market, 'facebook_spend', facebook_spend FROM panel
  UNION ALL SELECT market, 'search_spend', search_spend FROM panel
  UNION ALL SELECT market, 'ooh_spend', ooh_spend FROM panel
  UNION ALL SELECT market, 'print_spend', print_spend FROM panel
  UNION ALL SELECT market, 'competitor_price', competitor_price FROM panel
  UNION ALL SELECT market, 'events', events FROM panel
  UNION ALL SELECT market, 'trend', trend FROM panel
  UNION ALL SELECT market, 'seasonality', seasonality FROM panel
  UNION ALL SELECT market, 'promotions', promotions FROM panel
)
SELECT market, column_name, count(v) AS count, avg(v) AS mean,
  CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l WHERE v IS NOT NULL GROUP BY market, column_name
