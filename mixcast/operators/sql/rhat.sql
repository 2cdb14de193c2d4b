-- Rank-normalised split R-hat per geo and parameter: the larger of the bulk and folded values.
-- The inverse normal CDF is Wichura's algorithm AS241, as in the Spark query.
WITH d AS (
  SELECT geo_id, param, chain, draw, value,
    abs(value - median(value) OVER (PARTITION BY geo_id, param)) AS folded,
    row_number() OVER (PARTITION BY geo_id, param, chain ORDER BY draw) - 1 AS pos,
    count(*) OVER (PARTITION BY geo_id, param, chain) AS n
  FROM posterior_draws
), s AS (
  SELECT geo_id, param, value, folded,
    chain * 2 + CASE WHEN pos < floor(n / 2) THEN 0 ELSE 1 END AS half_chain
  FROM d WHERE pos < floor(n / 2) OR pos >= n - floor(n / 2)
), both_kinds AS (
  SELECT geo_id, param, half_chain, 'bulk' AS kind, value AS v FROM s
  UNION ALL SELECT geo_id, param, half_chain, 'tail', folded FROM s
), ranked AS (
  SELECT *, (rank() OVER (PARTITION BY geo_id, param, kind ORDER BY v)
      + (count(*) OVER (PARTITION BY geo_id, param, kind, v) - 1) / 2.0 - 0.375)
    / (count(*) OVER (PARTITION BY geo_id, param, kind) + 0.25) AS p
  FROM both_kinds
), q AS (
  SELECT *, p - 0.5 AS q, 0.180625 - (p - 0.5) * (p - 0.5) AS rc,
    sqrt(-ln(CASE WHEN p - 0.5 < 0 THEN p ELSE 1 - p END)) AS r
  FROM ranked
), z AS (
  SELECT geo_id, param, half_chain, kind,
    CASE WHEN p <= 0 OR p >= 1 THEN NULL
      WHEN abs(q) <= 0.425 THEN q * ((((((((2509.0809287301227) * rc + 33430.57558358813) * rc + 67265.7709270087) * rc + 45921.95393154987) * rc + 13731.69376550946) * rc + 1971.5909503065513) * rc + 133.14166789178438) * rc + 3.3871328727963665) / ((((((((5226.495278852854) * rc + 28729.085735721943) * rc + 39307.89580009271) * rc + 21213.794301586597) * rc + 5394.196021424751) * rc + 687.1870074920579) * rc + 42.31333070160091) * rc + 1.0)
      ELSE (CASE WHEN q < 0 THEN -1 ELSE 1 END) * (CASE WHEN r <= 5.0
        THEN ((((((((0.0007745450142783414) * (r - 1.6) + 0.022723844989269184) * (r - 1.6) + 0.2417807251774506) * (r - 1.6) + 1.2704582524523684) * (r - 1.6) + 3.6478483247632045) * (r - 1.6) + 5.769497221460691) * (r - 1.6) + 4.630337846156546) * (r - 1.6) + 1.4234371107496835) / ((((((((1.0507500716444169e-09) * (r - 1.6) + 0.0005475938084995345) * (r - 1.6) + 0.015198666563616457) * (r - 1.6) + 0.14810397642748008) * (r - 1.6) + 0.6897673349851) * (r - 1.6) + 1.6763848301838038) * (r - 1.6) + 2.053191626637759) * (r - 1.6) + 1.0)
        ELSE ((((((((2.0103343992922881e-07) * (r - 5.0) + 2.7115555687434876e-05) * (r - 5.0) + 0.0012426609473880784) * (r - 5.0) + 0.026532189526576124) * (r - 5.0) + 0.29656057182850487) * (r - 5.0) + 1.7848265399172913) * (r - 5.0) + 5.463784911164114) * (r - 5.0) + 6.657904643501103) / ((((((((2.0442631033899397e-15) * (r - 5.0) + 1.421511758316446e-07) * (r - 5.0) + 1.8463183175100548e-05) * (r - 5.0) + 0.0007868691311456133) * (r - 5.0) + 0.014875361290850615) * (r - 5.0) + 0.1369298809227358) * (r - 5.0) + 0.599832206555888) * (r - 5.0) + 1.0) END)
    END AS z
  FROM q
), h AS (
  SELECT geo_id, param, kind, half_chain, avg(z) AS m, var_samp(z) AS v, count(*) AS n FROM z
  GROUP BY geo_id, param, kind, half_chain
), k AS (
  SELECT geo_id, param, kind,
    sqrt(CASE WHEN avg(v) <> 0 THEN ((max(n) - 1) / max(n) * avg(v) + var_samp(m)) / avg(v) END) AS rhat
  FROM h GROUP BY geo_id, param, kind
)
SELECT geo_id, param, greatest(max(rhat) FILTER (WHERE kind = 'bulk'), max(rhat) FILTER (WHERE kind = 'tail')) AS rhat,
  greatest(max(rhat) FILTER (WHERE kind = 'bulk'), max(rhat) FILTER (WHERE kind = 'tail')) >= 1.01 AS flagged
FROM k GROUP BY geo_id, param
