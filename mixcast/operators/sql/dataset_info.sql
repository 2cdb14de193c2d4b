-- One-row description of the current panel.
SELECT count(*) AS rows, count(DISTINCT market) AS markets, count(DISTINCT geo_id) AS geos,
  max(week) AS n_weeks, min(date) AS date_min, max(date) AS date_max,
  list_sort(list(DISTINCT market)) AS market_names
FROM panel
