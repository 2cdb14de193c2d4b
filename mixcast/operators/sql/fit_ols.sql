-- Least squares per geo on its training weeks, negative base and channel effects set to zero.
-- uses: _ols_raw
SELECT geo_id, param,
  CASE WHEN param IN ('intercept', 'beta_tv', 'beta_facebook', 'beta_search', 'beta_ooh', 'beta_print')
    THEN greatest(value, 0.0) ELSE value END AS value
FROM _ols_raw
