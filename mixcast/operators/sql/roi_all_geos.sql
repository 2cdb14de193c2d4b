-- Every geo's channel ROI with its market and the channel's rank within the geo.
-- uses: _channel_totals
SELECT market, geo_id, channel, round(total_spend, 2) AS total_spend, round(total_contribution, 2) AS total_contribution,
  round(CASE WHEN total_spend <> 0 THEN total_contribution / total_spend END, 4) AS roi,
  CAST(row_number() OVER (PARTITION BY geo_id ORDER BY
    CASE WHEN total_spend <> 0 THEN total_contribution / total_spend END DESC NULLS LAST,
    CASE channel WHEN 'tv' THEN 0 WHEN 'facebook' THEN 1 WHEN 'search' THEN 2 WHEN 'ooh' THEN 3 ELSE 4 END) AS INTEGER) AS rank
FROM _channel_totals
