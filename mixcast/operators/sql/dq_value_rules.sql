-- Rows per market breaking each value rule.
WITH r AS (
  SELECT market, 'revenue_positive' AS rule, count(*) FILTER (WHERE revenue <= 0) AS failures FROM panel GROUP BY market
  UNION ALL SELECT market, 'spend_nonnegative_tv', count(*) FILTER (WHERE tv_spend < 0) FROM panel GROUP BY market
  UNION ALL SELECT market, 'spend_nonnegative_facebook', count(*) FILTER (WHERE facebook_spend < 0) FROM panel GROUP BY market
  UNION ALL SELECT market, 'spend_nonnegative_search', count(*) FILTER (WHERE search_spend < 0) FROM panel GROUP BY market
  UNION ALL SELECT market, 'spend_nonnegative_ooh', count(*) FILTER (WHERE ooh_spend < 0) FROM panel GROUP BY market
  UNION ALL SELECT market, 'spend_nonnegative_print', count(*) FILTER (WHERE print_spend < 0) FROM panel GROUP BY market
  UNION ALL SELECT market, 'seasonality_range', count(*) FILTER (WHERE seasonality IS NULL OR seasonality < 0.3 OR seasonality > 3.0) FROM panel GROUP BY market
  UNION ALL SELECT market, 'trend_range', count(*) FILTER (WHERE trend IS NULL OR trend < 0.5 OR trend > 2.0) FROM panel GROUP BY market
  UNION ALL SELECT market, 'events_binary', count(*) FILTER (WHERE events IS NULL OR events NOT IN (0, 1)) FROM panel GROUP BY market
  UNION ALL SELECT market, 'promotions_binary', count(*) FILTER (WHERE promotions IS NULL OR promotions NOT IN (0, 1)) FROM panel GROUP BY market
)
SELECT market, rule, failures, failures = 0 AS passed FROM r
