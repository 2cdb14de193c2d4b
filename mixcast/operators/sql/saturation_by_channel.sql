-- Saturated carryover per channel, by each channel's saturation type and parameters.
-- uses: adstock_by_channel
WITH l AS (
  SELECT geo_id, week, 'tv' AS channel, tv_adstocked AS a FROM adstock_by_channel
  UNION ALL SELECT geo_id, week, 'facebook', facebook_adstocked FROM adstock_by_channel
  UNION ALL SELECT geo_id, week, 'search', search_adstocked FROM adstock_by_channel
  UNION ALL SELECT geo_id, week, 'ooh', ooh_adstocked FROM adstock_by_channel
  UNION ALL SELECT geo_id, week, 'print', print_adstocked FROM adstock_by_channel
), m AS (
  SELECT geo_id, channel, coalesce(median(a) FILTER (WHERE a > 0), 1.0) AS m FROM l GROUP BY geo_id, channel
), v AS (
  SELECT l.geo_id, l.week, l.channel, l.a, m.m, lower(trim(c.saturation_type)) AS kind, c.hill_s AS s,
    coalesce(c.hill_k * m.m, m.m) AS k, coalesce(c.logistic_l, 1.0) AS top,
    least(greatest(-coalesce(c.logistic_k, 1.0) * (l.a / m.m - coalesce(c.logistic_x0, 0.5)), -60.0), 60.0) AS z
  FROM l JOIN m ON m.geo_id = l.geo_id AND m.channel = l.channel JOIN channels c ON c.channel = l.channel
)
SELECT geo_id, week, channel,
  CASE WHEN a IS NULL THEN NULL
    WHEN kind = 'hill' THEN
      CASE WHEN pow(k, s) + pow(greatest(a, 0), s) = 0 THEN 0.0
           ELSE least(greatest(pow(greatest(a, 0), s) / (pow(k, s) + pow(greatest(a, 0), s)), 0.0), 1.0) END
    WHEN kind = 'logistic' THEN least(greatest(top / (1 + exp(z)), 0.0), top)
  END AS saturated
FROM v
