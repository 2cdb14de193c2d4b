"""Statistical column functions: the inverse standard normal CDF.

Spark has no inverse normal CDF, so Wichura's algorithm AS241 (PPND16, 1988)
is written out as a column expression; ``ndtri_np`` is the same algorithm over
NumPy arrays for the Python-side samplers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# AS241 rational-approximation coefficients (Wichura 1988), lowest degree first.
_A = (
    3.3871328727963666080e0,
    1.3314166789178437745e2,
    1.9715909503065514427e3,
    1.3731693765509461125e4,
    4.5921953931549871457e4,
    6.7265770927008700853e4,
    3.3430575583588128105e4,
    2.5090809287301226727e3,
)
_B = (
    1.0,
    4.2313330701600911252e1,
    6.8718700749205790830e2,
    5.3941960214247511077e3,
    2.1213794301586595867e4,
    3.9307895800092710610e4,
    2.8729085735721942674e4,
    5.2264952788528545610e3,
)
_C = (
    1.42343711074968357734e0,
    4.63033784615654529590e0,
    5.76949722146069140550e0,
    3.64784832476320460504e0,
    1.27045825245236838258e0,
    2.41780725177450611770e-1,
    2.27238449892691845833e-2,
    7.74545014278341407640e-4,
)
_D = (
    1.0,
    2.05319162663775882187e0,
    1.67638483018380384940e0,
    6.89767334985100004550e-1,
    1.48103976427480074590e-1,
    1.51986665636164571966e-2,
    5.47593808499534494600e-4,
    1.05075007164441684324e-9,
)
_E = (
    6.65790464350110377720e0,
    5.46378491116411436990e0,
    1.78482653991729133580e0,
    2.96560571828504891230e-1,
    2.65321895265761230930e-2,
    1.24266094738807843860e-3,
    2.71155556874348757815e-5,
    2.01033439929228813265e-7,
)
_F = (
    1.0,
    5.99832206555887937690e-1,
    1.36929880922735805310e-1,
    1.48753612908506148525e-2,
    7.86869131145613259100e-4,
    1.84631831751005468180e-5,
    1.42151175831644588870e-7,
    2.04426310338993978564e-15,
)


def _poly(coefs, x):
    out = coefs[-1]
    for c in reversed(coefs[:-1]):
        out = out * x + c
    return out


def ndtri(p: Column) -> Column:
    """Inverse standard normal CDF of p in (0, 1); NULL outside."""
    q = p - 0.5
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_central) / _poly(_B, r_central)
    tail_p = F.when(q < 0, p).otherwise(1 - p)
    r = F.sqrt(-F.log(tail_p))
    near = _poly(_C, r - 1.6) / _poly(_D, r - 1.6)
    far = _poly(_E, r - 5.0) / _poly(_F, r - 5.0)
    tail = F.when(r <= 5.0, near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    value = F.when(F.abs(q) <= 0.425, central).otherwise(tail)
    return F.when((p > 0) & (p < 1), value)


def _table(*polynomials) -> np.ndarray:
    return np.array([[*coefs, *[0.0] * (8 - len(coefs))] for coefs in polynomials])


_CENTRAL, _NEAR, _FAR = _table(_A, _B), _table(_C, _D), _table(_E, _F)
#: Values whose powers are held together: few enough to stay in the cache.
_AT_ONCE = 8192


def _quotient_np(coefs: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Quotient of two polynomials, the rows of ``coefs``, over a flat array; both share the powers of ``x``."""
    out = np.empty(x.size)
    for start in range(0, x.size, _AT_ONCE):
        part = x[start : start + _AT_ONCE]
        powers = np.empty((8, part.size))
        powers[0] = 1.0
        powers[1] = part
        np.multiply(part, part, out=powers[2])
        np.multiply(powers[2], part, out=powers[3])
        np.multiply(powers[2], powers[2], out=powers[4])
        np.multiply(powers[1:4], powers[4], out=powers[5:])
        top, bottom = coefs @ powers
        np.divide(top, bottom, out=out[start : start + _AT_ONCE])
    return out


def ndtri_np(p: np.ndarray) -> np.ndarray:
    """Inverse standard normal CDF over an array of p in (0, 1)."""
    given = np.asarray(p, dtype=float)
    flat = given.reshape(-1)
    q = flat - 0.5
    out = _quotient_np(_CENTRAL, 0.180625 - q * q)
    out *= q
    tail = np.flatnonzero(np.abs(q) > 0.425)
    if tail.size:
        side = q[tail]
        r = np.sqrt(-np.log(np.where(side < 0, flat[tail], 0.5 - side)))
        value = _quotient_np(_NEAR, r - 1.6)
        far = np.flatnonzero(r > 5.0)
        if far.size:
            value[far] = _quotient_np(_FAR, r[far] - 5.0)
        out[tail] = np.copysign(value, side)
    return out.reshape(given.shape)


# Rational approximation of the upper tail, divided by exp(-x^2 / 2) (Hart 1968, 5666), lowest degree first.
_P = (220.206867912376, 221.213596169931, 112.079291497871, 33.912866078383, 6.37396220353165, 0.700383064443688, 3.52624965998911e-2)
_Q = (440.413735824752, 793.826512519948, 637.333633378831, 296.564248779674, 86.7807322029461, 16.064177579207, 1.75566716318264, 8.83883476483184e-2)
_TAIL = _table(_P, _Q)


def norm_cdf_np(x: np.ndarray) -> np.ndarray:
    """Standard normal distribution function over an array, with a relative error under 1e-5 in the lower tail."""
    flat = x.reshape(-1)
    size = np.abs(flat)
    np.minimum(size, 40.0, out=size)
    out = _quotient_np(_TAIL, size)
    size *= size
    size *= -0.5
    out *= np.exp(size, out=size)
    # 1 - tail above 0, without a branch per value.
    above = (flat > 0).astype(float)
    out *= 1.0 - 2.0 * above
    out += above
    return out.reshape(x.shape)
