-- Share of rows per market whose revenue exceeds total spend.
SELECT market, count(*) AS rows,
  avg(CASE WHEN revenue > coalesce(tv_spend, 0) + coalesce(facebook_spend, 0) + coalesce(search_spend, 0)
    + coalesce(ooh_spend, 0) + coalesce(print_spend, 0) THEN 1.0 ELSE 0.0 END) AS share,
  avg(CASE WHEN revenue > coalesce(tv_spend, 0) + coalesce(facebook_spend, 0) + coalesce(search_spend, 0)
    + coalesce(ooh_spend, 0) + coalesce(print_spend, 0) THEN 1.0 ELSE 0.0 END) > 0.8 AS passed
FROM panel GROUP BY market
