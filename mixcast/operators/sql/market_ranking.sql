-- Markets of the market table ranked by revenue and revenue per spend.
WITH k AS (
  SELECT market, sum(coalesce(revenue, 0)) AS total_revenue,
    sum(coalesce(tv_spend, 0) + coalesce(facebook_spend, 0) + coalesce(search_spend, 0)
      + coalesce(ooh_spend, 0) + coalesce(print_spend, 0)) AS total_spend
  FROM panel GROUP BY market
), j AS (
  SELECT k.market, m.market_name, k.total_revenue,
    CASE WHEN total_spend <> 0 THEN total_revenue / total_spend END AS revenue_per_spend
  FROM k JOIN markets m USING (market)
)
SELECT market, market_name, total_revenue, revenue_per_spend,
  CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS rank_revenue,
  CAST(rank() OVER (ORDER BY revenue_per_spend DESC NULLS LAST) AS INTEGER) AS rank_efficiency,
  revenue_per_spend >= avg(revenue_per_spend) OVER () AS efficient
FROM j
