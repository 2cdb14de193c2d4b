-- Saturated carryover and revenue, each divided by the median of its positive values in the geo.
-- uses: saturation_by_channel
WITH m AS (
  SELECT geo_id, channel, coalesce(median(saturated) FILTER (WHERE saturated > 0), 1.0) AS m
  FROM saturation_by_channel GROUP BY geo_id, channel
), n AS (
  SELECT s.geo_id, s.week, s.channel, s.saturated / m.m AS v
  FROM saturation_by_channel s JOIN m ON m.geo_id = s.geo_id AND m.channel = s.channel
), r AS (
  SELECT geo_id, coalesce(median(revenue) FILTER (WHERE revenue > 0), 1.0) AS m FROM panel GROUP BY geo_id
)
SELECT p.geo_id, p.week, p.revenue / r.m AS revenue_norm,
  max(n.v) FILTER (WHERE n.channel = 'tv') AS tv_norm,
  max(n.v) FILTER (WHERE n.channel = 'facebook') AS facebook_norm,
  max(n.v) FILTER (WHERE n.channel = 'search') AS search_norm,
  max(n.v) FILTER (WHERE n.channel = 'ooh') AS ooh_norm,
  max(n.v) FILTER (WHERE n.channel = 'print') AS print_norm
FROM panel p JOIN r ON r.geo_id = p.geo_id JOIN n ON n.geo_id = p.geo_id AND n.week = p.week
GROUP BY p.geo_id, p.week, p.revenue, r.m
