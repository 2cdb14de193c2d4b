-- Hill saturation with half-saturation 10000 and each channel's shape.
WITH l AS (
  SELECT geo_id, week, 'tv' AS channel, tv_spend AS x FROM panel
  UNION ALL SELECT geo_id, week, 'facebook', facebook_spend FROM panel
  UNION ALL SELECT geo_id, week, 'search', search_spend FROM panel
  UNION ALL SELECT geo_id, week, 'ooh', ooh_spend FROM panel
  UNION ALL SELECT geo_id, week, 'print', print_spend FROM panel
)
SELECT geo_id, week, l.channel,
  CASE WHEN x IS NULL THEN NULL
       ELSE least(greatest(pow(greatest(x, 0), c.hill_s) / (pow(10000.0, c.hill_s) + pow(greatest(x, 0), c.hill_s)), 0), 1) END AS hill
FROM l JOIN channels c ON c.channel = l.channel
