-- Slope of the Hill curve at each week's spend, with the series' median positive spend as K.
-- uses: saturation_hill_auto
WITH l AS (
  SELECT geo_id, week, 'tv' AS channel, tv_spend AS x FROM panel
  UNION ALL SELECT geo_id, week, 'facebook', facebook_spend FROM panel
  UNION ALL SELECT geo_id, week, 'search', search_spend FROM panel
  UNION ALL SELECT geo_id, week, 'ooh', ooh_spend FROM panel
  UNION ALL SELECT geo_id, week, 'print', print_spend FROM panel
), v AS (
  SELECT l.geo_id, l.week, l.channel, l.x, greatest(l.x, 0) AS xp, h.half_point AS k, c.hill_s AS s
  FROM l JOIN saturation_hill_auto h ON h.geo_id = l.geo_id AND h.week = l.week AND h.channel = l.channel
  JOIN channels c ON c.channel = l.channel
)
SELECT geo_id, week, channel,
  CASE WHEN x IS NULL OR k IS NULL OR k = 0 OR (xp = 0 AND s < 1) THEN NULL
       ELSE s * pow(xp, s - 1) * pow(k, s) / pow(pow(k, s) + pow(xp, s), 2) END AS marginal
FROM v
