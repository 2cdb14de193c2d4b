-- Geometric carryover as the explicit sum over earlier rows of decay^lag * spend.
WITH l AS (
  SELECT geo_id, week, 'tv' AS channel, tv_spend AS x FROM panel
  UNION ALL SELECT geo_id, week, 'facebook', facebook_spend FROM panel
  UNION ALL SELECT geo_id, week, 'search', search_spend FROM panel
  UNION ALL SELECT geo_id, week, 'ooh', ooh_spend FROM panel
  UNION ALL SELECT geo_id, week, 'print', print_spend FROM panel
), r AS (
  SELECT l.*, c.decay, row_number() OVER (PARTITION BY geo_id, l.channel ORDER BY week) AS r
  FROM l JOIN channels c ON c.channel = l.channel
)
SELECT t.geo_id, t.week, t.channel, t.x AS spend,
  CASE WHEN count(s.x) < count(*) THEN NULL ELSE sum(pow(t.decay, t.r - s.r) * s.x) END AS adstock
FROM r t JOIN r s ON s.geo_id = t.geo_id AND s.channel = t.channel AND s.r <= t.r
GROUP BY t.geo_id, t.week, t.channel, t.x
