-- Weekly seasonality per market from its profile, clipped to [0.5, 2].
WITH w AS (
  SELECT market, lower(trim(seasonality_type)) AS t, CAST(week AS INTEGER) AS week,
    2 * pi() * (week - 1) / 52 AS u
  FROM markets, range(1, 209) r(week)
)
SELECT market, week, least(greatest(
  CASE t
    WHEN 'standard' THEN 1 + 0.25 * sin(u - pi() / 2) + 0.10 * sin(2 * u)
    WHEN 'mediterranean' THEN 1 + 0.30 * sin(u - pi() / 3) + 0.05 * cos(2 * u)
    WHEN 'nordic' THEN 1 + 0.35 * sin(u - 0.6 * pi()) - 0.10 * sin(2 * u)
    WHEN 'eastern' THEN 1 + 0.28 * sin(u - pi() / 2.5) + 0.12 * cos(2 * u)
    WHEN 'mild' THEN 1 + 0.15 * sin(u - pi() / 2)
    ELSE 1.0
  END, 0.5), 2.0) AS seasonality
FROM w
