-- Per geo, week and channel under the stored model: cleaned spend, scaled carryover z and beta.
-- uses: _stored_models
WITH m AS (SELECT * FROM _stored_models),
p AS (
  SELECT panel.*, row_number() OVER (PARTITION BY panel.geo_id ORDER BY week) AS r
  FROM panel WHERE geo_id IN (SELECT geo_id FROM m)
),
l AS (
  SELECT geo_id, r, 'tv' AS channel, CASE WHEN tv_spend IS NULL OR isnan(tv_spend) OR tv_spend < 0 THEN 0.0 ELSE tv_spend END AS x FROM p
  UNION ALL SELECT geo_id, r, 'facebook' AS channel, CASE WHEN facebook_spend IS NULL OR isnan(facebook_spend) OR facebook_spend < 0 THEN 0.0 ELSE facebook_spend END AS x FROM p
  UNION ALL SELECT geo_id, r, 'search' AS channel, CASE WHEN search_spend IS NULL OR isnan(search_spend) OR search_spend < 0 THEN 0.0 ELSE search_spend END AS x FROM p
  UNION ALL SELECT geo_id, r, 'ooh' AS channel, CASE WHEN ooh_spend IS NULL OR isnan(ooh_spend) OR ooh_spend < 0 THEN 0.0 ELSE ooh_spend END AS x FROM p
  UNION ALL SELECT geo_id, r, 'print' AS channel, CASE WHEN print_spend IS NULL OR isnan(print_spend) OR print_spend < 0 THEN 0.0 ELSE print_spend END AS x FROM p
),
a AS (
  SELECT t.geo_id, t.r, t.channel, sum(pow(CASE t.channel WHEN 'tv' THEN m.decay_tv WHEN 'facebook' THEN m.decay_facebook WHEN 'search' THEN m.decay_search WHEN 'ooh' THEN m.decay_ooh WHEN 'print' THEN m.decay_print END, t.r - s.r) * s.x) AS a
  FROM l t JOIN l s ON s.geo_id = t.geo_id AND s.channel = t.channel AND s.r <= t.r
  JOIN m ON m.geo_id = t.geo_id
  GROUP BY t.geo_id, t.r, t.channel
),
h AS (
  SELECT a.geo_id, a.r, a.channel,
    CASE WHEN (CASE a.channel WHEN 'tv' THEN m.scale_tv WHEN 'facebook' THEN m.scale_facebook WHEN 'search' THEN m.scale_search WHEN 'ooh' THEN m.scale_ooh WHEN 'print' THEN m.scale_print END) <> 0 THEN a.a / (CASE a.channel WHEN 'tv' THEN m.scale_tv WHEN 'facebook' THEN m.scale_facebook WHEN 'search' THEN m.scale_search WHEN 'ooh' THEN m.scale_ooh WHEN 'print' THEN m.scale_print END) END AS z,
    CASE a.channel WHEN 'tv' THEN m.beta_tv WHEN 'facebook' THEN m.beta_facebook WHEN 'search' THEN m.beta_search WHEN 'ooh' THEN m.beta_ooh WHEN 'print' THEN m.beta_print END AS beta
  FROM a JOIN m ON m.geo_id = a.geo_id
)
SELECT p.geo_id, p.week, h.channel, l.x, h.z, h.beta, m.scale_revenue
FROM h JOIN p ON p.geo_id = h.geo_id AND p.r = h.r
JOIN l ON l.geo_id = h.geo_id AND l.r = h.r AND l.channel = h.channel
JOIN m ON m.geo_id = h.geo_id
