"""Saturation curves as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hill(x: Column, k: Column, s: Column) -> Column:
    """Hill curve ``x^S / (K^S + x^S)`` with x floored at 0, clipped to [0, 1].

    0 where the denominator is 0; NULL where x is NULL. A negative K counts as 0.
    """
    xs = F.pow(F.greatest(x, F.lit(0.0)), s)
    den = F.pow(F.when(k < 0, 0.0).otherwise(k), s) + xs
    value = F.when(den == 0, F.lit(0.0)).otherwise(xs / den)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))
    )


def hill_unit(z: Column, s: Column | float = 2.0) -> Column:
    """Hill curve with half-saturation 1: ``z^S / (1 + z^S)``.

    1 where a finite z is too large for ``z^S``; NaN for an infinite z, which is no spend.
    """
    s = s if isinstance(s, Column) else F.lit(float(s))
    zs = F.pow(z, s)
    infinite = F.lit(float("inf"))
    return F.when((zs == infinite) & (z < infinite), F.lit(1.0)).otherwise(zs / (zs + 1.0))


def logistic(u: Column, top: Column, k: Column, x0: Column) -> Column:
    """``L / (1 + exp(z))`` with ``z = -k (u - x0)`` clamped to [-60, 60], clipped to [0, L]."""
    z = -k * (u - x0)
    z = F.when(z > 60, F.lit(60.0)).when(z < -60, F.lit(-60.0)).otherwise(z)
    value = top / (F.exp(z) + 1.0)
    return F.when(u.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(value, F.lit(0.0)), top)
    )


def hill_slope(x: Column, k: Column, s: Column) -> Column:
    """Derivative of the Hill curve: ``S x^(S-1) K^S / (K^S + x^S)^2``.

    NULL when x is NULL, K is 0 or NULL, or x = 0 with S < 1 (infinite slope).
    """
    xf = F.greatest(x, F.lit(0.0))
    ks = F.pow(k, s)
    value = s * F.pow(xf, s - 1) * ks / F.pow(ks + F.pow(xf, s), F.lit(2.0))
    undefined = x.isNull() | k.isNull() | (k == 0) | ((xf == 0) & (s < 1))
    return F.when(~undefined, value)
