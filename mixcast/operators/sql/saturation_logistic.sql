-- Logistic saturation of spend measured in units of the series' median positive spend.
WITH l AS (
  SELECT geo_id, week, 'tv' AS channel, tv_spend AS x FROM panel
  UNION ALL SELECT geo_id, week, 'facebook', facebook_spend FROM panel
  UNION ALL SELECT geo_id, week, 'search', search_spend FROM panel
  UNION ALL SELECT geo_id, week, 'ooh', ooh_spend FROM panel
  UNION ALL SELECT geo_id, week, 'print', print_spend FROM panel
), m AS (
  SELECT geo_id, channel, coalesce(median(x) FILTER (WHERE x > 0), 1.0) AS m FROM l GROUP BY geo_id, channel
), z AS (
  SELECT l.geo_id, l.week, l.channel, l.x,
    coalesce(c.logistic_l, 1.0) AS top,
    least(greatest(-coalesce(c.logistic_k, 1.0) * (l.x / m.m - coalesce(c.logistic_x0, 0.5)), -60.0), 60.0) AS z
  FROM l JOIN m ON m.geo_id = l.geo_id AND m.channel = l.channel JOIN channels c ON c.channel = l.channel
)
SELECT geo_id, week, channel,
  CASE WHEN x IS NULL THEN NULL ELSE least(greatest(top / (1 + exp(z)), 0.0), top) END AS logistic
FROM z
