-- Bulk effective sample size per geo and parameter: rank-normalised split chains,
-- multi-chain autocorrelation, Geyer's initial monotone sequence truncated at the
-- first non-positive pair sum, and tau at least 1 / log10(S).
WITH d AS (
  SELECT geo_id, param, chain, draw, value,
    row_number() OVER (PARTITION BY geo_id, param, chain ORDER BY draw) - 1 AS pos,
    count(*) OVER (PARTITION BY geo_id, param, chain) AS n
  FROM posterior_draws
), s AS (
  SELECT geo_id, param, value,
    chain * 2 + CASE WHEN pos < floor(n / 2) THEN 0 ELSE 1 END AS half_chain,
    CAST(CASE WHEN pos < floor(n / 2) THEN pos ELSE pos - (n - floor(n / 2)) END AS BIGINT) AS i
  FROM d WHERE pos < floor(n / 2) OR pos >= n - floor(n / 2)
), ranked AS (
  SELECT *, (rank() OVER (PARTITION BY geo_id, param ORDER BY value)
      + (count(*) OVER (PARTITION BY geo_id, param, value) - 1) / 2.0 - 0.375)
    / (count(*) OVER (PARTITION BY geo_id, param) + 0.25) AS p
  FROM s
), q AS (
  SELECT *, p - 0.5 AS q, 0.180625 - (p - 0.5) * (p - 0.5) AS rc,
    sqrt(-ln(CASE WHEN p - 0.5 < 0 THEN p ELSE 1 - p END)) AS r
  FROM ranked
), z AS (
  SELECT geo_id, param, half_chain, i, CASE WHEN p <= 0 OR p >= 1 THEN NULL
      WHEN abs(q) <= 0.425 THEN q * ((((((((2509.0809287301227) * rc + 33430.57558358813) * rc + 67265.7709270087) * rc + 45921.95393154987) * rc + 13731.69376550946) * rc + 1971.5909503065513) * rc + 133.14166789178438) * rc + 3.3871328727963665) / ((((((((5226.495278852854) * rc + 28729.085735721943) * rc + 39307.89580009271) * rc + 21213.794301586597) * rc + 5394.196021424751) * rc + 687.1870074920579) * rc + 42.31333070160091) * rc + 1.0)
      ELSE (CASE WHEN q < 0 THEN -1 ELSE 1 END) * (CASE WHEN r <= 5.0
        THEN ((((((((0.0007745450142783414) * (r - 1.6) + 0.022723844989269184) * (r - 1.6) + 0.2417807251774506) * (r - 1.6) + 1.2704582524523684) * (r - 1.6) + 3.6478483247632045) * (r - 1.6) + 5.769497221460691) * (r - 1.6) + 4.630337846156546) * (r - 1.6) + 1.4234371107496835) / ((((((((1.0507500716444169e-09) * (r - 1.6) + 0.0005475938084995345) * (r - 1.6) + 0.015198666563616457) * (r - 1.6) + 0.14810397642748008) * (r - 1.6) + 0.6897673349851) * (r - 1.6) + 1.6763848301838038) * (r - 1.6) + 2.053191626637759) * (r - 1.6) + 1.0)
        ELSE ((((((((2.0103343992922881e-07) * (r - 5.0) + 2.7115555687434876e-05) * (r - 5.0) + 0.0012426609473880784) * (r - 5.0) + 0.026532189526576124) * (r - 5.0) + 0.29656057182850487) * (r - 5.0) + 1.7848265399172913) * (r - 5.0) + 5.463784911164114) * (r - 5.0) + 6.657904643501103) / ((((((((2.0442631033899397e-15) * (r - 5.0) + 1.421511758316446e-07) * (r - 5.0) + 1.8463183175100548e-05) * (r - 5.0) + 0.0007868691311456133) * (r - 5.0) + 0.014875361290850615) * (r - 5.0) + 0.1369298809227358) * (r - 5.0) + 0.599832206555888) * (r - 5.0) + 1.0) END)
    END AS z FROM q
), c AS (
  SELECT *, z - avg(z) OVER (PARTITION BY geo_id, param, half_chain) AS x,
    count(*) OVER (PARTITION BY geo_id, param, half_chain) AS n
  FROM z
), acov AS (
  SELECT a.geo_id, a.param, a.half_chain, b.i - a.i AS t, sum(a.x * b.x) / max(a.n) AS g
  FROM c a JOIN c b ON b.geo_id = a.geo_id AND b.param = a.param AND b.half_chain = a.half_chain AND b.i >= a.i
  GROUP BY a.geo_id, a.param, a.half_chain, b.i - a.i
), means AS (
  SELECT geo_id, param, count(*) AS m, max(n) AS n, var_samp(cm) AS var_means FROM (
    SELECT geo_id, param, half_chain, avg(z) AS cm, count(*) AS n FROM z GROUP BY geo_id, param, half_chain
  ) GROUP BY geo_id, param
), mg AS (
  SELECT geo_id, param, t, avg(g) AS g FROM acov GROUP BY geo_id, param, t
), v AS (
  SELECT mg.geo_id, mg.param, means.m, means.n,
    max(mg.g) FILTER (WHERE mg.t = 0) * means.n / (means.n - 1) AS mean_var,
    max(mg.g) FILTER (WHERE mg.t = 0) * means.n / (means.n - 1) * (means.n - 1) / means.n
      + CASE WHEN means.m > 1 THEN means.var_means ELSE 0 END AS var_plus
  FROM mg JOIN means USING (geo_id, param) GROUP BY mg.geo_id, mg.param, means.m, means.n, means.var_means
), rho AS (
  SELECT mg.geo_id, mg.param, mg.t, CASE WHEN mg.t = 0 THEN 1.0 ELSE 1 - (v.mean_var - mg.g) / v.var_plus END AS rho, v.n, v.m
  FROM mg JOIN v USING (geo_id, param)
), pairs AS (
  SELECT geo_id, param, t // 2 AS k, sum(rho) AS pk, max(n) AS n, max(m) AS m
  FROM rho GROUP BY geo_id, param, t // 2 HAVING count(*) = 2
), falling AS (
  SELECT *, min(pk) OVER (PARTITION BY geo_id, param ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS least
  FROM pairs
), tau AS (
  SELECT geo_id, param, max(n) AS n, max(m) AS m, 2 * sum(greatest(least, 0)) - 1 AS tau
  FROM falling GROUP BY geo_id, param
)
SELECT geo_id, param, m * n / greatest(tau, 1 / log10(m * n)) AS ess,
  m * n / greatest(tau, 1 / log10(m * n)) < 400 AS flagged
FROM tau
