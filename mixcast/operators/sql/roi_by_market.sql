-- Channel ROI pooled over the geos of each market.
-- uses: _channel_totals
SELECT market, channel, count(*) AS geos, sum(total_spend) AS total_spend,
  sum(total_contribution) AS total_contribution,
  round(CASE WHEN sum(total_spend) <> 0 THEN sum(total_contribution) / sum(total_spend) END, 4) AS roi
FROM _channel_totals GROUP BY market, channel
