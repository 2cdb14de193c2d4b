"""Least-squares media-mix fits for many series in one job.

Features are built in Spark: carryover over the whole series, medians (scales)
over the rows being fitted. The data enter the fit only through the sufficient
statistics ``n, X'X, X'y``, which a grouped aggregate computes JVM-side with
map-side partial sums. Only those 55 numbers per series cross to Python, where
batched linear algebra solves every series of an Arrow batch at once, with the
minimum-norm solution when a design is rank-deficient (for example a fold
without any event week). Series with infinite spend get no coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcast.functions.numeric import clean_spend
from mixcast.functions.saturation import hill_unit
from mixcast.operators import carryover
from mixcast.schema import CHANNELS, COEFFICIENTS, CONTROLS
from mixcast.session import ship_package

REGRESSORS: tuple[str, ...] = (*(f"h_{c}" for c in CHANNELS), *CONTROLS)
SCALES: tuple[str, ...] = ("scale_revenue", *(f"scale_{c}" for c in CHANNELS))
# Coefficients floored at 0 after the fit: base and media effects.
NON_NEGATIVE: tuple[str, ...] = ("intercept", *(f"beta_{c}" for c in CHANNELS))


def _pairs() -> list[tuple[int, int]]:
    p = len(REGRESSORS)
    return [(i, j) for i in range(p) for j in range(i, p)]


def carried(panel: DataFrame, decays: dict[str, Column | float], keys=("geo_id",)) -> DataFrame:
    """Add cleaned spend ``x_<ch>`` and carryover ``<ch>_a`` over each whole series."""
    base = panel.select(*panel.columns, *(clean_spend(F.col(f"{ch}_spend")).alias(f"x_{ch}") for ch in CHANNELS))
    terms = [carryover.CarryTerm(f"{ch}_a", F.col(f"x_{ch}"), decays[ch]) for ch in CHANNELS]
    return carryover.geometric(base, list(keys), "week", terms)


def fit_features(carried_rows: DataFrame, keys: list[str], shape: Column | float = 2.0) -> DataFrame:
    """Scaled model features with scales from the ``train`` rows of each key.

    ``scale_<ch>`` is the median of positive carryover on train rows (1 if none);
    ``scale_revenue`` the median of non-null train revenue (1 if 0 or none).
    """
    w = Window.partitionBy(*keys)
    train = F.col("split") == "train"
    m_rev = F.median(F.when(train, F.col("revenue"))).over(w)
    scales = [F.when(m_rev.isNull() | (m_rev == 0), F.lit(1.0)).otherwise(m_rev).alias("scale_revenue")]
    for ch in CHANNELS:
        a = F.col(f"{ch}_a")
        m = F.median(F.when(train & (a > 0), a)).over(w)
        scales.append(F.coalesce(m, F.lit(1.0)).alias(f"scale_{ch}"))
    scaled = carried_rows.select(*carried_rows.columns, *scales)
    return scaled.select(
        *scaled.columns,
        (F.col("revenue") / F.col("scale_revenue")).alias("y"),
        *(hill_unit(F.col(f"{ch}_a") / F.col(f"scale_{ch}"), shape).alias(f"h_{ch}") for ch in CHANNELS),
    )


def sufficient_stats(features: DataFrame, keys: list[str]) -> DataFrame:
    """Per key over usable train rows: ``n``, means, and centred ``X'X`` and ``X'y``.

    Centring on the key's means (a window over rows already clustered by key)
    takes the intercept out of the normal equations, so the near-collinearity
    of the intercept with slow controls such as trend does not square into the
    condition number of the solve.
    """
    usable = F.col("y").isNotNull()
    for r in REGRESSORS:
        usable = usable & F.col(r).isNotNull()
    rows = features.where((F.col("split") == "train") & usable)
    w = Window.partitionBy(*keys)
    names = [*REGRESSORS, "y"]
    centred = rows.select(
        *keys,
        *(F.col(s) for s in SCALES if s in features.columns),
        *(F.avg(c).over(w).alias(f"mean_{c}") for c in names),
        *(F.col(c).alias(f"raw_{c}") for c in names),
    ).select(
        "*", *((F.col(f"raw_{c}") - F.col(f"mean_{c}")).alias(f"c_{c}") for c in names)
    )
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.first(f"mean_{c}").alias(f"m_{i}") for i, c in enumerate(names)]
    aggs += [F.sum(F.col(f"c_{REGRESSORS[i]}") * F.col(f"c_{REGRESSORS[j]}")).alias(f"g_{i}_{j}") for i, j in _pairs()]
    aggs += [F.sum(F.col(f"c_{r}") * F.col("c_y")).alias(f"b_{i}") for i, r in enumerate(REGRESSORS)]
    aggs.append(F.sum(F.col("c_y") * F.col("c_y")).alias("s_yy"))
    aggs += [F.max(s).alias(s) for s in SCALES if s in features.columns]
    return centred.groupBy(*keys).agg(*aggs)


def _smallest_solution(
    scaled: np.ndarray, b: np.ndarray, d: np.ndarray, varies: np.ndarray, means: np.ndarray, y_mean: np.ndarray
) -> np.ndarray:
    """Coefficients of systems that may be rank-deficient, see ``least_squares``; ``scaled`` has columns scaled by ``d``."""
    size, vectors = np.linalg.eigh(scaled)
    used = size > 1e-12 * np.maximum(size[:, -1:], 1e-300)
    part = np.where(used, np.einsum("gij,gi->gj", vectors, b * d) / np.where(used, size, 1.0), 0.0)
    slopes = d * np.einsum("gij,gj->gi", vectors, part)
    beta = np.concatenate([(y_mean - np.einsum("gi,gi->g", means, slopes))[:, None], slopes], axis=1)
    short = np.flatnonzero(~used.all(axis=1))
    if short.size:
        free = np.where(varies, d, 1.0)[short][:, :, None] * vectors[short] * ~used[short][:, None, :]
        idle = np.concatenate([-np.einsum("gi,gij->gj", means[short], free)[:, None, :], free], axis=1)
        idle /= np.maximum(np.linalg.norm(idle, axis=1, keepdims=True), 1e-300)
        beta[short] -= np.einsum("gij,gjk,gk->gi", idle, np.linalg.pinv(idle), beta[short])
    return beta


#: Systems eliminated together: enough to outweigh the cost of a call, few enough to stay in the cache.
BLOCK_SYSTEMS = 1024


def _eliminated(a: np.ndarray, b: np.ndarray, idle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solutions and determinants of positive definite systems, which are the arrays' last axis; ``idle`` columns get 0."""
    rows = np.concatenate([a, b[:, None]], axis=1)
    np.einsum("iim->im", rows[:, :-1])[idle] = 1.0
    size, det = len(b), np.ones(b.shape[1])
    for j in range(size):
        det *= rows[j, j]
        share = rows[j, j + 1 :] / rows[j, j]
        for i in range(j + 1, size):
            rows[i, i:] -= share[i - j - 1] * rows[j, i:]
        rows[j, j + 1 :] = share
    found = rows[:, size]
    for j in range(size - 1, 0, -1):
        found[:j] -= rows[:j, j] * found[j]
    return found, det


def least_squares(g: np.ndarray, b: np.ndarray, means: np.ndarray, y_mean: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Least-squares coefficients, intercept first, from stacked centred sums.

    ``g`` and ``b`` are the centred ``X'X`` and ``X'y`` over ``n`` rows. Columns
    are scaled to a unit diagonal, which removes the spread of regressor
    magnitudes from the condition number. Where the design, intercept included,
    is rank-deficient, the part of the solution along directions that leave
    every prediction unchanged is taken out, which gives the smallest solution.
    Systems with values that are not finite get NaN.
    """
    out = np.empty((len(g), 1 + g.shape[1]))
    for start in range(0, len(g), BLOCK_SYSTEMS):
        at = slice(start, start + BLOCK_SYSTEMS)
        with np.errstate(all="ignore"):
            out[at] = _solved_block(g[at], b[at], means[at], y_mean[at], n[at])
    return out


def _solved_block(g: np.ndarray, b: np.ndarray, means: np.ndarray, y_mean: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``least_squares`` of one block of systems."""
    g, b, means = np.ascontiguousarray(g.transpose(1, 2, 0)), np.ascontiguousarray(b.T), np.ascontiguousarray(means.T)
    good = np.ones(len(n), dtype=bool)
    if not np.isfinite(g.sum() + b.sum() + means.sum() + y_mean.sum()):
        good = np.isfinite(g).all(axis=(0, 1)) & np.isfinite(b).all(axis=0) & np.isfinite(means).all(axis=0) & np.isfinite(y_mean)
        g, b, means = (np.where(good, a, 0.0) for a in (g, b, means))
    spread = np.einsum("iim->im", g)
    # A constant column's deviations are rounding errors of its mean.
    varies = spread > 1e-26 * n * means**2
    d = np.where(varies, 1.0 / np.sqrt(np.where(varies, spread, 1.0)), 0.0)
    scaled = g * d[:, None]
    scaled *= d
    idle = ~varies
    slopes, det = _eliminated(scaled, b * d, idle)
    slopes *= d
    # A constant column shares the level with the intercept; the smallest solution splits it by their sizes.
    level = (y_mean - (means * slopes).sum(axis=0)) / (1.0 + (means * means * idle).sum(axis=0))
    beta = np.concatenate([level[None], np.where(idle, level * means, slopes)]).T
    # With a unit diagonal no eigenvalue is below det / e: these are far from rank-deficient.
    rest = np.flatnonzero(~(det > 1e-6))
    if rest.size:
        beta[rest] = _smallest_solution(scaled[..., rest].transpose(2, 0, 1), b[:, rest].T, d[:, rest].T, varies[:, rest].T, means[:, rest].T, y_mean[rest])
    beta[~good] = np.nan
    return beta


def solve_batch(stats: pd.DataFrame, keys: list[str], clamp: bool, min_rows: int) -> pd.DataFrame:
    """Coefficients of every row of ``stats`` (one per series): slopes from the
    centred system, intercept from the means."""
    p = len(REGRESSORS)
    stats = stats[stats["n"] >= min_rows]
    if stats.empty:
        return pd.DataFrame(
            {
                **{k: pd.Series([], dtype=stats[k].dtype) for k in keys},
                "param": pd.Series([], dtype="str"),
                "value": pd.Series([], dtype="float64"),
            }
        )
    g = np.zeros((len(stats), p, p))
    for i, j in _pairs():
        v = stats[f"g_{i}_{j}"].to_numpy(dtype=float)
        g[:, i, j] = v
        g[:, j, i] = v
    b = np.stack([stats[f"b_{i}"].to_numpy(dtype=float) for i in range(p)], axis=1)
    means = np.stack([stats[f"m_{i}"].to_numpy(dtype=float) for i in range(p + 1)], axis=1)
    beta = least_squares(g, b, means[:, :p], means[:, p], stats["n"].to_numpy(dtype=float))
    solved = np.isfinite(beta).all(axis=1)
    stats, beta = stats[solved], beta[solved]
    if clamp:
        for name in NON_NEGATIVE:
            i = COEFFICIENTS.index(name)
            beta[:, i] = np.maximum(beta[:, i], 0.0)
    names = list(COEFFICIENTS)
    values = [beta]
    extra = [s for s in SCALES if s in stats.columns]
    if extra:
        names += extra
        values.append(stats[extra].to_numpy(dtype=float))
    table = np.concatenate(values, axis=1)
    out = {k: np.repeat(stats[k].to_numpy(), len(names)) for k in keys}
    out["param"] = np.tile(np.array(names, dtype=object), len(stats))
    out["value"] = table.reshape(-1)
    return pd.DataFrame(out)


def solve(stats: DataFrame, keys: list[str], clamp: bool = True, min_rows: int | None = None) -> DataFrame:
    """Long coefficients ``(keys..., param, value)`` for every key with enough rows."""
    need = len(REGRESSORS) + 1 if min_rows is None else min_rows
    key_fields = [stats.schema[k] for k in keys]
    schema = T.StructType(
        [*key_fields, T.StructField("param", T.StringType()), T.StructField("value", T.DoubleType())]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield solve_batch(batch, keys, clamp, need)

    ship_package(stats.sparkSession)
    return stats.mapInPandas(run, schema)


def wide_coefficients(long: DataFrame, keys: list[str], params=(*COEFFICIENTS, *SCALES)) -> DataFrame:
    """One row per key with a column per parameter."""
    return long.groupBy(*keys).agg(*(F.max(F.when(F.col("param") == p, F.col("value"))).alias(p) for p in params))


def fit_ols(features: DataFrame, keys: list[str], clamp: bool = True) -> DataFrame:
    """Coefficients and scales per key, long; keys with fewer than 9 usable rows, or with infinite values, give none."""
    return solve(sufficient_stats(features, keys), keys, clamp)
