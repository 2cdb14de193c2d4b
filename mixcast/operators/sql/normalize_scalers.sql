-- Median of positive values per geo and column, 1 when none.
WITH s AS (
  SELECT geo_id,
    median(revenue) FILTER (WHERE revenue > 0) AS revenue,
    median(tv_spend) FILTER (WHERE tv_spend > 0) AS tv_spend,
    median(facebook_spend) FILTER (WHERE facebook_spend > 0) AS facebook_spend,
    median(search_spend) FILTER (WHERE search_spend > 0) AS search_spend,
    median(ooh_spend) FILTER (WHERE ooh_spend > 0) AS ooh_spend,
    median(print_spend) FILTER (WHERE print_spend > 0) AS print_spend
  FROM panel GROUP BY geo_id
)
SELECT geo_id, 'revenue' AS name, coalesce(revenue, 1.0) AS scale FROM s
UNION ALL SELECT geo_id, 'tv_spend', coalesce(tv_spend, 1.0) FROM s
UNION ALL SELECT geo_id, 'facebook_spend', coalesce(facebook_spend, 1.0) FROM s
UNION ALL SELECT geo_id, 'search_spend', coalesce(search_spend, 1.0) FROM s
UNION ALL SELECT geo_id, 'ooh_spend', coalesce(ooh_spend, 1.0) FROM s
UNION ALL SELECT geo_id, 'print_spend', coalesce(print_spend, 1.0) FROM s
