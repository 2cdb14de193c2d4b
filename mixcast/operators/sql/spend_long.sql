-- Panel spend in long form, one row per geo, week and channel.
SELECT geo_id, market, week, channel, spend FROM (
  SELECT geo_id, market, week, 'tv' AS channel, tv_spend AS spend FROM panel
  UNION ALL SELECT geo_id, market, week, 'facebook', facebook_spend FROM panel
  UNION ALL SELECT geo_id, market, week, 'search', search_spend FROM panel
  UNION ALL SELECT geo_id, market, week, 'ooh', ooh_spend FROM panel
  UNION ALL SELECT geo_id, market, week, 'print', print_spend FROM panel
)
