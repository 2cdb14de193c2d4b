-- Monday dates and compounding trend per market and week.
SELECT market, CAST(week AS INTEGER) AS week, CAST(DATE '2021-01-04' + CAST(7 * (week - 1) AS INTEGER) AS DATE) AS date,
  pow(trend_rate, week / 52.0) AS trend
FROM markets, range(1, 209) r(week)
