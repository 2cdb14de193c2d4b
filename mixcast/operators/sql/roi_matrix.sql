-- Market by channel ROI, one column per channel.
-- uses: roi_by_market
SELECT market,
  max(roi) FILTER (WHERE channel = 'tv') AS roi_tv,
  max(roi) FILTER (WHERE channel = 'facebook') AS roi_facebook,
  max(roi) FILTER (WHERE channel = 'search') AS roi_search,
  max(roi) FILTER (WHERE channel = 'ooh') AS roi_ooh,
  max(roi) FILTER (WHERE channel = 'print') AS roi_print
FROM roi_by_market GROUP BY market
