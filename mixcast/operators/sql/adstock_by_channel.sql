-- All five channels' carryover side by side, each by its channel's carryover type.
-- uses: adstock_geometric, adstock_delayed
WITH v AS (
  SELECT g.geo_id, g.week, g.channel,
    CASE lower(trim(c.adstock_type)) WHEN 'geometric' THEN g.adstock WHEN 'delayed' THEN d.adstock END AS a
  FROM adstock_geometric g
  JOIN adstock_delayed d ON d.geo_id = g.geo_id AND d.week = g.week AND d.channel = g.channel
  JOIN channels c ON c.channel = g.channel
)
SELECT geo_id, week,
  max(a) FILTER (WHERE channel = 'tv') AS tv_adstocked,
  max(a) FILTER (WHERE channel = 'facebook') AS facebook_adstocked,
  max(a) FILTER (WHERE channel = 'search') AS search_adstocked,
  max(a) FILTER (WHERE channel = 'ooh') AS ooh_adstocked,
  max(a) FILTER (WHERE channel = 'print') AS print_adstocked
FROM v GROUP BY geo_id, week
