-- Headline KPIs per market; null money counts as 0.
WITH a AS (
  SELECT market, count(*) AS rows, sum(coalesce(revenue, 0)) AS total_revenue,
    CAST(count(DISTINCT week) AS INTEGER) AS weeks,
    sum(coalesce(tv_spend, 0)) AS tv, sum(coalesce(facebook_spend, 0)) AS facebook,
    sum(coalesce(search_spend, 0)) AS search, sum(coalesce(ooh_spend, 0)) AS ooh,
    sum(coalesce(print_spend, 0)) AS print
  FROM panel GROUP BY market
)
SELECT market, rows, total_revenue, total_revenue / rows AS mean_revenue,
  tv + facebook + search + ooh + print AS total_spend, weeks,
  (tv + facebook + search + ooh + print) / weeks AS weekly_spend,
  CASE WHEN tv + facebook + search + ooh + print <> 0 THEN total_revenue / (tv + facebook + search + ooh + print) END AS revenue_per_spend,
  CASE
    WHEN tv >= facebook AND tv >= search AND tv >= ooh AND tv >= print THEN 'tv'
    WHEN facebook >= search AND facebook >= ooh AND facebook >= print THEN 'facebook'
    WHEN search >= ooh AND search >= print THEN 'search'
    WHEN ooh >= print THEN 'ooh'
    ELSE 'print'
  END AS top_channel
FROM a
