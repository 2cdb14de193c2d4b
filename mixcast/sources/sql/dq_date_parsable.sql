-- Landed rows per market whose date is not clean ISO, not parsable, or off its week.
WITH p AS (
  SELECT upper(trim(market)) AS market, week,
    CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS iso,
    CASE
      WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(date, '\d{4}/\d{2}/\d{2}') THEN CAST(try_strptime(date, '%Y/%m/%d') AS DATE)
      WHEN regexp_full_match(date, '\d{2}\.\d{2}\.\d{4}') THEN CAST(try_strptime(date, '%d.%m.%Y') AS DATE)
    END AS d
  FROM geo_weeks
)
SELECT market, count(*) AS rows,
  count(*) FILTER (WHERE iso IS NULL) AS not_iso,
  count(*) FILTER (WHERE d IS NULL) AS unparsable,
  count(*) FILTER (WHERE d IS NOT NULL AND d <> DATE '2021-01-04' + 7 * (week - 1)) AS week_mismatch,
  count(*) FILTER (WHERE d IS NULL) = 0 AS passed
FROM p GROUP BY market
