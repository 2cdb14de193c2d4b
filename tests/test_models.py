"""Carryover, least squares and convergence diagnostics against brute-force
NumPy versions on small tables built here, odd rows included."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mixcast.operators import carryover, fit
from mixcast.operators.fit import REGRESSORS
from mixcast.schema import CHANNELS, COEFFICIENTS


def _series_table(spark):
    """Three series: gaps in the week numbers, a NULL spend, one single-row series."""
    rows = []
    rng = np.random.default_rng(3)
    for geo, weeks in ((1, list(range(1, 41))), (2, [1, 2, 5, 6, 7, 30, 31]), (3, [9])):
        for w in weeks:
            x = float(rng.uniform(0, 100))
            if geo == 2 and w == 6:
                x = None
            rows.append((geo, w, x))
    return spark.createDataFrame(rows, "geo_id long, week int, x double")


def _brute_geometric(xs, d):
    out, a = [], 0.0
    for x in xs:
        a = (float("nan") if x is None else x) + d * a
        out.append(a)
    return out


@pytest.mark.parametrize("decay", [0.0, 0.3, 0.9, 1.0])
def test_geometric_carryover_matches_recurrence(spark, decay):
    df = _series_table(spark)
    got = carryover.geometric(df, ["geo_id"], "week", [carryover.CarryTerm("a", F.col("x"), decay)]).toPandas()
    for geo, g in df.toPandas().groupby("geo_id"):
        g = g.sort_values("week")
        xs = [None if pd.isna(v) else v for v in g["x"]]
        want = _brute_geometric(xs, decay)
        have = got[got.geo_id == geo].sort_values("week")["a"].tolist()
        for w, h in zip(want, have):
            if math.isnan(w):
                assert h is None or (isinstance(h, float) and math.isnan(h))
            else:
                assert math.isclose(w, h, rel_tol=1e-12, abs_tol=1e-9)


@pytest.mark.parametrize("decay", [0.7, 0.999, 1.0])
def test_carryover_has_no_length_limit(spark, decay):
    rng = np.random.default_rng(5)
    xs = rng.uniform(0, 100, 3000)
    df = spark.createDataFrame([(1, w, float(x)) for w, x in enumerate(xs)], "geo_id long, week int, x double")
    got = carryover.geometric(df, ["geo_id"], "week", [carryover.CarryTerm("a", F.col("x"), decay)]).toPandas()
    assert np.allclose(got.sort_values("week")["a"], _brute_geometric(xs, decay), rtol=1e-10)


def test_delayed_carryover_matches_sum(spark):
    decay, peak = 0.6, 2
    df = _series_table(spark).where("x IS NOT NULL")
    geo = carryover.geometric(df, ["geo_id"], "week", [carryover.CarryTerm("g", F.col("x"), decay)])
    got = carryover.delayed_raw(geo, ["geo_id"], "week", "g", F.col("x"), decay, peak, "dl").toPandas()
    for gid, g in got.groupby("geo_id"):
        g = g.sort_values("week")
        xs = g["x"].to_numpy()
        for t in range(len(xs)):
            want = sum(decay ** abs(lag - peak) * xs[t - lag] for lag in range(t + 1))
            assert math.isclose(g["dl"].iloc[t], want, rel_tol=1e-12)


def _features(spark, n_geos=3, weeks=60, events=True, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for geo in range(n_geos):
        for w in range(weeks):
            h = rng.uniform(0, 1, len(CHANNELS))
            ctrl = [rng.normal(1, 0.1), 1 + w / 500, float(rng.integers(0, 2)) if events else 0.0]
            y = 0.5 + h @ np.array([0.3, -0.2, 0.1, 0.4, 0.05]) + np.dot(ctrl, [0.4, -0.3, 0.1]) + rng.normal(0, 0.02)
            split = "train" if w < weeks - 10 else "test"
            rows.append((geo, w + 1, split, float(y), *map(float, h), *ctrl))
    if n_geos:
        # an odd row: a missing target is not usable
        rows.append((0, weeks + 1, "train", None, *([0.5] * len(CHANNELS)), 1.0, 1.0, 0.0))
    schema = "geo_id long, week int, split string, y double, " + ", ".join(f"{r} double" for r in REGRESSORS)
    return spark.createDataFrame(rows, schema)


def _lstsq(pdf):
    tr = pdf[(pdf.split == "train") & pdf.y.notna()]
    x = np.column_stack([np.ones(len(tr)), tr[list(REGRESSORS)].to_numpy()])
    beta, *_ = np.linalg.lstsq(x, tr.y.to_numpy(), rcond=None)
    return beta


@pytest.mark.parametrize("events", [True, False])
def test_ols_matches_lstsq(spark, events):
    feats = _features(spark, events=events)
    got = fit.fit_ols(feats, ["geo_id"], clamp=False).toPandas()
    pdf = feats.toPandas()
    for geo, g in pdf.groupby("geo_id"):
        want = _lstsq(g)
        have = got[got.geo_id == geo].set_index("param").value
        for name, w in zip(COEFFICIENTS, want):
            assert math.isclose(have[name], w, rel_tol=1e-6, abs_tol=1e-8), (name, have[name], w)


def test_ols_takes_smallest_solution(spark):
    """A constant control and two proportional channels leave the coefficients open."""
    feats = _features(spark).withColumn("seasonality", F.lit(0.1)).withColumn("h_search", F.col("h_tv") * 0.3)
    got = fit.fit_ols(feats, ["geo_id"], clamp=False).toPandas()
    for geo, g in feats.toPandas().groupby("geo_id"):
        have = got[got.geo_id == geo].set_index("param").value
        assert np.allclose(have[list(COEFFICIENTS)], _lstsq(g), rtol=1e-6, atol=1e-8)


def test_ols_clamps_negative_base_and_media_only(spark):
    feats = _features(spark, n_geos=1)
    raw = fit.fit_ols(feats, ["geo_id"], clamp=False).toPandas().set_index("param").value
    clamped = fit.fit_ols(feats, ["geo_id"]).toPandas().set_index("param").value
    assert raw["beta_facebook"] < 0 and clamped["beta_facebook"] == 0.0
    assert raw["gamma_trend"] < 0 and clamped["gamma_trend"] == raw["gamma_trend"]
    for name in ("beta_tv", "beta_ooh", "gamma_seasonality"):
        assert clamped[name] == raw[name]


def test_ols_skips_series_with_too_few_rows(spark):
    feats = _features(spark, n_geos=2, weeks=25)
    got = fit.fit_ols(feats, ["geo_id"]).toPandas()
    assert set(got.geo_id) == {0, 1}
    few = feats.where("geo_id = 1 AND week <= 3").union(feats.where("geo_id = 0"))
    assert set(fit.fit_ols(few, ["geo_id"]).toPandas().geo_id) == {0}


# ------------------------------------------------------------ diagnostics


def _ndtri(p):
    # a slow, exact inverse: bisection on the normal CDF written with erfc
    lo, hi = -40.0, 40.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if 0.5 * math.erfc(-mid / math.sqrt(2)) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def _rank_normal(x):
    flat = x.ravel()
    order = pd.Series(flat).rank(method="average").to_numpy()
    z = np.array([_ndtri((r - 0.375) / (len(flat) + 0.25)) for r in order])
    return z.reshape(x.shape)


def _split_rhat(x):
    m, n = x.shape
    half = n // 2
    halves = np.concatenate([x[:, :half], x[:, n - half :]])
    means, variances = halves.mean(axis=1), halves.var(axis=1, ddof=1)
    w = variances.mean()
    b = half * means.var(ddof=1)
    return math.sqrt(((half - 1) / half * w + b / half) / w)


def _brute_rhat(chains):
    bulk = _split_rhat(_rank_normal(_split_input(chains)))
    folded = np.abs(chains - np.median(chains))
    tail = _split_rhat(_rank_normal(_split_input(folded)))
    return max(bulk, tail)


def _split_input(x):
    n = x.shape[1]
    half = n // 2
    # rank over the draws that the split keeps (an odd middle draw is dropped)
    keep = np.concatenate([x[:, :half], x[:, n - half :]], axis=1)
    return keep


def _draws_table(spark):
    rng = np.random.default_rng(11)
    rows, arrays = [], {}
    for geo, kind in ((1, "iid"), (2, "shifted"), (3, "ar")):
        chains = rng.normal(size=(4, 101))
        if kind == "shifted":
            chains[2] += 3.0
        if kind == "ar":
            for t in range(1, 101):
                chains[:, t] = 0.95 * chains[:, t - 1] + 0.3 * chains[:, t]
        arrays[geo] = chains
        for c in range(4):
            for d in range(101):
                rows.append((geo, c, d, "beta_tv", float(chains[c, d])))
    return spark.createDataFrame(rows, "geo_id long, chain int, draw int, param string, value double"), arrays
