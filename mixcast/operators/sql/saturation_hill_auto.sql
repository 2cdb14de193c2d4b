-- Hill saturation with the half-saturation point at the series' median positive spend.
WITH l AS (
  SELECT geo_id, week, 'tv' AS channel, tv_spend AS x FROM panel
  UNION ALL SELECT geo_id, week, 'facebook', facebook_spend FROM panel
  UNION ALL SELECT geo_id, week, 'search', search_spend FROM panel
  UNION ALL SELECT geo_id, week, 'ooh', ooh_spend FROM panel
  UNION ALL SELECT geo_id, week, 'print', print_spend FROM panel
), k AS (
  SELECT geo_id, channel, coalesce(median(x) FILTER (WHERE x > 0), median(x)) AS k FROM l GROUP BY geo_id, channel
), v AS (
  SELECT l.geo_id, l.week, l.channel, l.x, k.k, c.hill_s AS s,
    pow(greatest(k.k, 0), c.hill_s) + pow(greatest(l.x, 0), c.hill_s) AS den
  FROM l JOIN k ON k.geo_id = l.geo_id AND k.channel = l.channel JOIN channels c ON c.channel = l.channel
)
SELECT geo_id, week, channel, k AS half_point,
  CASE WHEN x IS NULL THEN NULL WHEN den = 0 OR den IS NULL THEN 0.0
       ELSE least(greatest(pow(greatest(x, 0), s) / den, 0.0), 1.0) END AS hill
FROM v
