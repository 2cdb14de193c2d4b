-- Hill response on a 300-point grid up to 1.2 times the largest spend.
WITH l AS (
  SELECT geo_id, 'tv' AS channel, tv_spend AS x FROM panel
  UNION ALL SELECT geo_id, 'facebook', facebook_spend FROM panel
  UNION ALL SELECT geo_id, 'search', search_spend FROM panel
  UNION ALL SELECT geo_id, 'ooh', ooh_spend FROM panel
  UNION ALL SELECT geo_id, 'print', print_spend FROM panel
), s AS (
  SELECT geo_id, channel, min(x) AS spend_min, max(x) AS spend_max, median(x) FILTER (WHERE x > 0) AS k
  FROM l WHERE x IS NOT NULL GROUP BY geo_id, channel
), g AS (
  SELECT s.*, CAST(point AS INTEGER) AS point, point * (spend_max * 1.2) / 299 AS x
  FROM s, range(0, 300) r(point) WHERE k IS NOT NULL
)
SELECT geo_id, channel, point, x, x * x / (k * k + x * x) AS response, spend_min, spend_max FROM g
