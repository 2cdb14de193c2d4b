-- Geometric carryover rescaled so each geo-channel series keeps its total spend.
-- uses: adstock_geometric
WITH s AS (
  SELECT *, count(adstock) OVER w < count(*) OVER w AS any_null, max(adstock) OVER w AS mx,
    sum(spend) OVER w AS sx, sum(adstock) OVER w AS sa
  FROM adstock_geometric WINDOW w AS (PARTITION BY geo_id, channel)
)
SELECT geo_id, week, channel,
  CASE WHEN any_null THEN NULL WHEN mx > 0 THEN adstock * sx / sa ELSE adstock END AS adstock_normalized
FROM s
