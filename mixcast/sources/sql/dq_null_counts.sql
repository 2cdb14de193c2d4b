-- Null and NaN cells per column of the landed rows.
WITH c AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE geo_id IS NULL) AS geo_id,
    count(*) FILTER (WHERE market IS NULL) AS market,
    count(*) FILTER (WHERE week IS NULL) AS week,
    count(*) FILTER (WHERE date IS NULL) AS date,
    count(*) FILTER (WHERE revenue IS NULL) AS revenue, count(*) FILTER (WHERE isnan(revenue)) AS revenue_nan,
    count(*) FILTER (WHERE tv_spend IS NULL) AS tv_spend, count(*) FILTER (WHERE isnan(tv_spend)) AS tv_spend_nan,
    count(*) FILTER (WHERE facebook_spend IS NULL) AS facebook_spend, count(*) FILTER (WHERE isnan(facebook_spend)) AS facebook_spend_nan,
    count(*) FILTER (WHERE search_spend IS NULL) AS search_spend, count(*) FILTER (WHERE isnan(search_spend)) AS search_spend_nan,
    count(*) FILTER (WHERE ooh_spend IS NULL) AS ooh_spend, count(*) FILTER (WHERE isnan(ooh_spend)) AS ooh_spend_nan,
    count(*) FILTER (WHERE print_spend IS NULL) AS print_spend, count(*) FILTER (WHERE isnan(print_spend)) AS print_spend_nan,
    count(*) FILTER (WHERE competitor_price IS NULL) AS competitor_price, count(*) FILTER (WHERE isnan(competitor_price)) AS competitor_price_nan,
    count(*) FILTER (WHERE events IS NULL) AS events, count(*) FILTER (WHERE isnan(events)) AS events_nan,
    count(*) FILTER (WHERE trend IS NULL) AS trend, count(*) FILTER (WHERE isnan(trend)) AS trend_nan,
    count(*) FILTER (WHERE seasonality IS NULL) AS seasonality, count(*) FILTER (WHERE isnan(seasonality)) AS seasonality_nan,
    count(*) FILTER (WHERE promotions IS NULL) AS promotions, count(*) FILTER (WHERE isnan(promotions)) AS promotions_nan,
    count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at,
    count(*) FILTER (WHERE source_file IS NULL) AS source_file
  FROM geo_weeks
), cols AS (
  SELECT 'geo_id' AS column_name, rows, geo_id AS nulls, 0 AS nans FROM c
  UNION ALL SELECT 'market', rows, market, 0 FROM c
  UNION ALL SELECT 'week', rows, week, 0 FROM c
  UNION ALL SELECT 'date', rows, date, 0 FROM c
  UNION ALL SELECT 'revenue', rows, revenue, revenue_nan FROM c
  UNION ALL SELECT 'tv_spend', rows, tv_spend, tv_spend_nan FROM c
  UNION ALL SELECT 'facebook_spend', rows, facebook_spend, facebook_spend_nan FROM c
  UNION ALL SELECT 'search_spend', rows, search_spend, search_spend_nan FROM c
  UNION ALL SELECT 'ooh_spend', rows, ooh_spend, ooh_spend_nan FROM c
  UNION ALL SELECT 'print_spend', rows, print_spend, print_spend_nan FROM c
  UNION ALL SELECT 'competitor_price', rows, competitor_price, competitor_price_nan FROM c
  UNION ALL SELECT 'events', rows, events, events_nan FROM c
  UNION ALL SELECT 'trend', rows, trend, trend_nan FROM c
  UNION ALL SELECT 'seasonality', rows, seasonality, seasonality_nan FROM c
  UNION ALL SELECT 'promotions', rows, promotions, promotions_nan FROM c
  UNION ALL SELECT 'loaded_at', rows, loaded_at, 0 FROM c
  UNION ALL SELECT 'source_file', rows, source_file, 0 FROM c
)
SELECT column_name, rows, CAST(nulls AS BIGINT) AS nulls, CAST(nans AS BIGINT) AS nans, nulls + nans = 0 AS passed FROM cols
