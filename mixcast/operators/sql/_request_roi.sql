-- ROI per accepted request and channel: the geo's for a geo request, the market's otherwise.
-- uses: _accepted_requests, channel_roi, roi_by_market
SELECT a.request_id, c.channel, c.roi FROM _accepted_requests a JOIN channel_roi c ON c.geo_id = a.geo_id
WHERE a.geo_id IS NOT NULL
UNION ALL
SELECT a.request_id, m.channel, m.roi FROM _accepted_requests a JOIN roi_by_market m ON m.market = a.market
WHERE a.geo_id IS NULL
