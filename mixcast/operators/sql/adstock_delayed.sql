-- Delayed carryover: decay^|lag - peak| weights over earlier rows, rescaled to the series' spend.
WITH l AS (
  SELECT geo_id, week, 'tv' AS channel, tv_spend AS x FROM panel
  UNION ALL SELECT geo_id, week, 'facebook', facebook_spend FROM panel
  UNION ALL SELECT geo_id, week, 'search', search_spend FROM panel
  UNION ALL SELECT geo_id, week, 'ooh', ooh_spend FROM panel
  UNION ALL SELECT geo_id, week, 'print', print_spend FROM panel
), r AS (
  SELECT l.*, c.decay, c.peak, row_number() OVER (PARTITION BY geo_id, l.channel ORDER BY week) AS r
  FROM l JOIN channels c ON c.channel = l.channel
), raw AS (
  SELECT t.geo_id, t.week, t.channel, t.x, sum(pow(t.decay, abs((t.r - s.r) - t.peak)) * s.x) AS raw
  FROM r t JOIN r s ON s.geo_id = t.geo_id AND s.channel = t.channel AND s.r <= t.r
  GROUP BY t.geo_id, t.week, t.channel, t.x
), s AS (
  SELECT *, count(x) OVER w < count(*) OVER w AS any_null, sum(x) OVER w AS sx, sum(raw) OVER w AS sr
  FROM raw WINDOW w AS (PARTITION BY geo_id, channel)
)
SELECT geo_id, week, channel,
  CASE WHEN any_null THEN NULL WHEN sx > 0 AND sr > 0 THEN raw * sx / sr ELSE raw END AS adstock
FROM s
