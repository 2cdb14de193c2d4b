-- Repeated (geo_id, week) keys and exact repeats of landed rows, per market.
WITH t AS (SELECT *, upper(trim(market)) AS m FROM geo_weeks),
per_market AS (
  SELECT m AS market, count(*) AS rows,
    count(DISTINCT (geo_id, week)) AS keys
  FROM t GROUP BY m
),
distinct_rows AS (
  SELECT m AS market, count(*) AS n FROM (SELECT DISTINCT * FROM t) GROUP BY m
)
SELECT p.market, p.rows, p.keys, p.rows - p.keys AS extra_rows, p.rows - d.n AS exact_repeats,
  p.rows = p.keys AS passed
FROM per_market p JOIN distinct_rows d USING (market)
