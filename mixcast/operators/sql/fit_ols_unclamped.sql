-- Least squares per geo on its training weeks, coefficients as solved.
-- uses: _ols_raw
SELECT * FROM _ols_raw
