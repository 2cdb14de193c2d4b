"""Posterior predictive replicates and leave-one-out accuracy from posterior draws.

Both pair each draw of a geo with each of its weeks; that product is the
result itself (one replicate or log-likelihood per draw and week), bounded by
the sampler's draw count times the weeks of one geo.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcast.operators.scoring import hill_features
from mixcast.schema import CHANNELS, COEFFICIENTS, CONTROLS
from mixcast.session import ship_package
from mixcast.sources.dims import join_per_series

GEO = "geo_id"
DRAW_KEY = [GEO, "chain", "draw"]
PARAMS = (*COEFFICIENTS, "sigma")


def draws_wide(draws: DataFrame) -> DataFrame:
    """One row per (geo, chain, draw) with a column per parameter, prefixed ``d_``."""
    return draws.groupBy(*DRAW_KEY).agg(
        *(F.max(F.when(F.col("param") == p, F.col("value"))).alias(f"d_{p}") for p in PARAMS)
    )


def weekly_features(panel: DataFrame, models: DataFrame, geos: DataFrame) -> DataFrame:
    """Per geo and week: scaled target and the stored model's Hill features."""
    with_geo = models.join(geos, GEO, "left_semi")
    feats = hill_features(join_per_series(panel, with_geo, GEO), [GEO])
    return feats.select(
        GEO,
        "week",
        "revenue",
        "scale_revenue",
        (F.col("revenue") / F.col("scale_revenue")).alias("y"),
        *(f"h_{ch}" for ch in CHANNELS),
        *CONTROLS,
    )


def draw_mean() -> Column:
    mu = F.col("d_intercept")
    for ch in CHANNELS:
        mu = mu + F.col(f"d_beta_{ch}") * F.col(f"h_{ch}")
    for c in CONTROLS:
        mu = mu + F.col(f"d_gamma_{c}") * F.col(c)
    return mu


def _uniform(seed: int, stream: int) -> Column:
    """A (0, 1] uniform from a hash of the seed and the (geo, chain, draw, week) cell."""
    h = F.xxhash64(F.lit(seed), F.col(GEO), F.col("chain"), F.col("draw"), F.col("week"), F.lit(stream))
    return (F.pmod(h, F.lit(2**52)).cast("double") + 1.0) / float(2**52)


def replicates(draws: DataFrame, panel: DataFrame, models: DataFrame, seed: int = 42) -> DataFrame:
    """Replicated weekly revenue per draw: ``(mu + sigma * noise) * scale_revenue``.

    The noise is standard normal by Box-Muller from hashed uniforms, so it is
    reproducible and independent of partitioning.
    """
    wide = draws_wide(draws)
    weeks = weekly_features(panel, models, wide.select(GEO).distinct())
    pairs = wide.join(weeks, GEO)
    noise = F.sqrt(-2.0 * F.log(_uniform(seed, 1))) * F.cos(2 * math.pi * _uniform(seed, 2))
    return pairs.select(
        *DRAW_KEY,
        "week",
        ((draw_mean() + F.col("d_sigma") * noise) * F.col("scale_revenue")).alias("y_rep"),
    )


# ------------------------------------------------------------------ PSIS-LOO


def pareto_tails(excess: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shape k and scale of generalised Pareto tails, one per row of ascending excesses.

    The estimate of Zhang and Stephens (2009): the mean of theta = -k / scale
    over a grid of candidates weighted by their profile likelihood. The shape is
    then drawn towards 0.5 with the weight of ten observations (Vehtari et al.,
    2024). A tail that underflows has an infinite shape.
    """
    n = excess.shape[1]
    largest, quartile = excess[:, -1:], excess[:, [int(n / 4 + 0.5) - 1]]
    fits = quartile[:, 0] > 0
    largest, quartile = np.where(fits[:, None], largest, 1.0), np.where(fits[:, None], quartile, 1.0)
    candidates = 30 + int(math.sqrt(n))
    spread = 1 - np.sqrt(candidates / (np.arange(candidates) + 0.5))
    theta = 1 / largest + spread / (3 * quartile)

    def shape(t: np.ndarray) -> np.ndarray:
        return np.log1p(-t[:, :, None] * excess[:, None, :]).mean(axis=2)

    with np.errstate(divide="ignore", invalid="ignore"):
        k = shape(theta)
        likelihood = n * (np.log(-theta / k) - k - 1)
        weight = np.exp(likelihood - np.nanmax(likelihood, axis=1, keepdims=True))
        best = np.nansum(theta * weight, axis=1) / np.nansum(weight, axis=1)
        k = shape(best[:, None])[:, 0]
        scale = -k / best
    fits &= np.isfinite(k) & np.isfinite(scale)
    return np.where(fits, (n * k + 5) / (n + 10), np.inf), np.where(fits, scale, np.nan)


def smoothed_log_weights(log_ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normalised log importance weights of every row and the shape k of its tail.

    The largest ratios of a row are replaced by the expected order statistics
    of the Pareto tail fitted to them, and none exceeds the largest raw ratio.
    Rows of equal ratios need no smoothing and have the shape 0; rows whose tail
    can't be fitted keep their raw weights and have an infinite shape.
    """
    draws = log_ratios.shape[1]
    logs = log_ratios - log_ratios.max(axis=1, keepdims=True)
    tail = math.ceil(min(0.2 * draws, 3 * math.sqrt(draws)))
    k = np.where(np.ptp(logs, axis=1) == 0, 0.0, np.inf)
    if tail > 4:
        order = np.argsort(logs, axis=1)
        top = order[:, -tail:]
        floor = np.exp(np.take_along_axis(logs, order[:, [-tail - 1]], axis=1))
        varied = np.flatnonzero(k)
        excess = np.exp(np.take_along_axis(logs, top, axis=1)) - floor
        k[varied], scale = pareto_tails(excess[varied])
        fitted = np.isfinite(k[varied])
        rows, scale = varied[fitted], scale[fitted, None]
        shape = np.where(k[rows] == 0, 1e-12, k[rows])[:, None]
        above = -np.log1p(-(np.arange(tail) + 0.5) / tail)
        expected = floor[rows] + scale * np.expm1(shape * above) / shape
        logs[rows[:, None], top[rows]] = np.minimum(np.log(expected), 0.0)
    return logs - np.logaddexp.reduce(logs, axis=1, keepdims=True), k


def pointwise(likelihoods: np.ndarray) -> pd.DataFrame:
    """Leave-one-out and plain log predictive density of every week of a (week, draw) array."""
    weights, k = smoothed_log_weights(-likelihoods)
    return pd.DataFrame(
        {
            "elpd": np.logaddexp.reduce(weights + likelihoods, axis=1),
            "lppd": np.logaddexp.reduce(likelihoods, axis=1) - math.log(likelihoods.shape[1]),
            "k": k,
        }
    )


def _pointwise_of_geo(cells: pd.DataFrame) -> pd.DataFrame:
    """All weeks of one geo at once; weeks that miss some draws go apart."""
    cells = cells.sort_values("week", kind="stable")
    size = cells.groupby("week")["ll"].transform("size")
    parts = [pointwise(part["ll"].to_numpy().reshape(-1, n)) for n, part in cells.groupby(size)]
    return pd.concat(parts).assign(geo_id=cells[GEO].iloc[0])


def loo(draws: DataFrame, panel: DataFrame, models: DataFrame, bad_k: float = 0.7) -> DataFrame:
    """PSIS leave-one-out per geo: elpd_loo, p_loo, its standard error and Pareto-k counts.

    The pointwise log-likelihood is on the scaled model (revenue / scale_revenue).
    The weeks of a geo are smoothed over its draws in one grouped step; sums
    per geo are Spark aggregates.
    """
    wide = draws_wide(draws)
    weeks = weekly_features(panel, models, wide.select(GEO).distinct()).where(F.col("y").isNotNull())
    pairs = wide.join(weeks, GEO)
    resid = F.col("y") - draw_mean()
    sig = F.col("d_sigma")
    ll = -0.5 * F.log(2 * math.pi * sig * sig) - resid * resid / (2 * sig * sig)
    cells = pairs.select(GEO, "week", ll.alias("ll")).where(F.col("ll").isNotNull())
    ship_package(draws.sparkSession)
    point = cells.groupBy(GEO).applyInPandas(_pointwise_of_geo, "geo_id long, elpd double, lppd double, k double")
    return point.groupBy(GEO).agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.sum("elpd").alias("elpd_loo"),
        F.sum(F.col("lppd") - F.col("elpd")).alias("p_loo"),
        F.sqrt(F.count(F.lit(1)) * F.var_pop("elpd")).alias("se"),
        F.max("k").alias("max_pareto_k"),
        F.count_if(F.col("k") > bad_k).alias("n_bad_k"),
    )
