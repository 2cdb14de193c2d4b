"""Posterior summaries, predictive replicates, approximate quartiles and the
grid search, against NumPy on the small table set."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from mixcast.plans import jobs
from mixcast.schema import CHANNELS, CONTROLS
from mixcast.sources.tables import read_table


def _hdi(values: np.ndarray, prob: float = 0.94):
    v = np.sort(values)
    k = int(math.floor(prob * len(v)))
    widths = v[k:] - v[: len(v) - k]
    j = int(np.argmin(widths))
    return v[j], v[j + k]


def test_posterior_summary_against_numpy(spark, small_tables):
    got = jobs.posterior_summary(spark, small_tables).toPandas().set_index(["geo_id", "param"])
    draws = read_table(spark, small_tables, "posterior_draws").toPandas()
    for (geo, param), g in draws.groupby(["geo_id", "param"]):
        row = got.loc[(geo, param)]
        v = g.value.to_numpy()
        assert math.isclose(row["mean"], v.mean(), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row["sd"], v.std(ddof=1), rel_tol=1e-9)
        lo, hi = _hdi(v)
        assert math.isclose(row.hdi_low, lo) and math.isclose(row.hdi_high, hi)
    for geo, g in got.groupby(level=0):
        want = bool(((g.rhat < 1.01) & (g.ess > 400)).all())
        assert bool(g.converged.iloc[0]) == want


def _features(panel: pd.DataFrame, decays: dict, scales: dict, shape: float = 2.0) -> pd.DataFrame:
    """Hill features of one geo's weeks from carryover with given decays and scales."""
    out = panel.sort_values("week").copy()
    for ch in CHANNELS:
        x = out[f"{ch}_spend"].fillna(0).clip(lower=0).to_numpy()
        a = np.zeros(len(x))
        for t in range(len(x)):
            a[t] = x[t] + (decays[ch] * a[t - 1] if t else 0.0)
        out[f"a_{ch}"] = a
        if scales is not None:
            z = a / scales[ch]
            out[f"h_{ch}"] = z**shape / (1 + z**shape)
    return out


def test_replicates_are_normal_around_the_draw_mean(spark, small_tables):
    reps = jobs.posterior_predictive(spark, small_tables).toPandas()
    draws = read_table(spark, small_tables, "posterior_draws").toPandas()
    wide = draws.pivot_table(index=["geo_id", "chain", "draw"], columns="param", values="value").reset_index()
    models = jobs.model_store_latest(spark, small_tables).toPandas().set_index("geo_id")
    panel = jobs.panel_current(spark, small_tables).toPandas()
    scores = []
    for geo, g in reps.groupby("geo_id"):
        m = models.loc[geo]
        feats = _features(
            panel[panel.geo_id == geo], {c: m[f"decay_{c}"] for c in CHANNELS}, {c: m[f"scale_{c}"] for c in CHANNELS}
        ).set_index("week")
        joined = g.merge(wide, on=["geo_id", "chain", "draw"])
        f = feats.loc[joined.week]
        mu = joined.intercept.to_numpy().copy()
        for ch in CHANNELS:
            mu += joined[f"beta_{ch}"].to_numpy() * f[f"h_{ch}"].to_numpy()
        for c in CONTROLS:
            mu += joined[f"gamma_{c}"].to_numpy() * f[c].to_numpy()
        scores.append((joined.y_rep.to_numpy() / m.scale_revenue - mu) / joined.sigma.to_numpy())
    z = np.concatenate(scores)
    assert len(z) > 10_000
    assert abs(z.mean()) < 0.02 and abs(z.std() - 1) < 0.02
    assert abs(np.mean(np.abs(z) < 1.96) - 0.95) < 0.01


def test_approximate_quartiles_are_within_rank_error(spark, small_tables):
    approx = jobs.describe_panel_approx(spark, small_tables).toPandas().set_index(["market", "column_name"])
    exact = jobs.describe_panel(spark, small_tables).toPandas().set_index(["market", "column_name"])
    panel = jobs.panel_current(spark, small_tables).toPandas()
    for (market, col), row in approx.iterrows():
        values = np.sort(panel.loc[panel.market == market, col].dropna().to_numpy())
        n = len(values)
        assert row["count"] == n and row["count"] == exact.loc[(market, col), "count"]
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            ranks = np.nonzero(values == row[name])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1, (market, col, name)


def test_grid_search_candidates_against_numpy(spark, small_tables):
    results = jobs.grid_search(spark, small_tables).toPandas()
    grid = read_table(spark, small_tables, "search_grid").toPandas()
    panel = jobs.panel_current(spark, small_tables).toPandas()
    split = jobs.temporal_split(spark, small_tables).toPandas()
    geo = results.geo_id.min()
    rows = panel[panel.geo_id == geo].merge(split[split.geo_id == geo][["week", "split"]], on="week")
    for config_id in (0, 364, 728):
        cand = grid[grid.config_id == results.config_id.min() + config_id]
        decays = dict(zip(cand.channel, cand.decay))
        shape = float(cand.hill_s.iloc[0])
        f = _features(rows, decays, None)
        train = f.split == "train"
        scales = {ch: (np.median(a[a > 0]) if (a := f.loc[train, f"a_{ch}"].to_numpy()).any() else 1.0) for ch in CHANNELS}
        for ch in CHANNELS:
            z = f[f"a_{ch}"] / scales[ch]
            f[f"h_{ch}"] = z**shape / (1 + z**shape)
        scale_rev = f.loc[train, "revenue"].dropna().median() or 1.0
        x = np.column_stack([np.ones(len(f)), f[[f"h_{c}" for c in CHANNELS] + list(CONTROLS)].to_numpy()])
        y = f.revenue.to_numpy() / scale_rev
        use = train.to_numpy() & ~np.isnan(y) & ~np.isnan(x).any(axis=1)
        beta, *_ = np.linalg.lstsq(x[use], y[use], rcond=None)
        beta[:6] = np.maximum(beta[:6], 0)
        test = (f.split == "test").to_numpy() & ~np.isnan(y)
        pred, actual = x[test] @ beta * scale_rev, f.revenue.to_numpy()[test]
        e = pred - actual
        r2 = 1 - (e @ e) / ((actual - actual.mean()) ** 2).sum()
        got = results[(results.geo_id == geo) & (results.config_id == cand.config_id.iloc[0])].iloc[0]
        assert got.status == "ok" and math.isclose(got.r2, r2, rel_tol=1e-6), (config_id, got.r2, r2)


def test_tuning_picks_the_best_fast_candidate(spark, small_tables):
    tuned = jobs.tune_all_geos(spark, small_tables).toPandas().set_index("geo_id")
    results = jobs.grid_search(spark, small_tables).toPandas()
    fast = read_table(spark, small_tables, "search_grid").toPandas().query("fast").config_id.unique()
    ok = results[results.config_id.isin(fast) & (results.status == "ok")]
    for geo, g in ok.groupby("geo_id"):
        best = g.sort_values(["r2", "config_id"], ascending=[False, True]).iloc[0]
        assert tuned.loc[geo, "config_id"] == best.config_id
        assert bool(tuned.loc[geo, "meets_min_r2"]) == (best.r2 >= 0.70)


def test_psis_loo_matches_exact_leave_one_out():
    """Normal data with known unit variance and a flat prior on the mean: the
    posterior is N(ybar, 1/n) and each exact leave-one-out predictive density is
    N(y_i; mean of the others, 1 + 1/(n - 1))."""
    from mixcast.operators.predictive import pointwise, smoothed_log_weights

    rng = np.random.default_rng(5)
    n, draws = 40, 4000
    y = rng.normal(0.3, 1.0, n)
    mu = rng.normal(y.mean(), 1 / math.sqrt(n), draws)
    points = pointwise(-0.5 * math.log(2 * math.pi) - 0.5 * (y[:, None] - mu) ** 2)
    var = 1 + 1 / (n - 1)
    others = (y.sum() - y) / (n - 1)
    exact = -0.5 * math.log(2 * math.pi * var) - (y - others) ** 2 / (2 * var)
    assert (points.k < 0.7).all() and abs(points.elpd.sum() - exact.sum()) < 0.1
    ratios = np.vstack([rng.normal(0, 1, 1000), np.zeros(1000), np.linspace(0, 1e6, 1000)])
    weights, k = smoothed_log_weights(ratios)
    assert np.allclose(np.exp(weights).sum(axis=1), 1.0)
    assert k[0] < 0.7 and k[1] == 0 and k[2] == math.inf


def test_pareto_tail_recovers_its_shape():
    from mixcast.operators.predictive import pareto_tails

    u = (np.arange(4000) + 0.5) / 4000
    shapes = np.array([0.2, 0.5, 0.9])
    k, scale = pareto_tails(2.0 * np.expm1(-shapes[:, None] * np.log1p(-u)) / shapes[:, None])
    assert np.allclose(k, shapes, atol=0.03) and np.allclose(scale, 2.0, rtol=0.05)


def test_tuning_by_lowest_mape(spark, small_tables):
    from mixcast.operators import training

    panel = jobs.panel_current(spark, small_tables)
    results = jobs.grid_search(spark, small_tables)
    tuned = training.tune(panel, results, metric="mape").toPandas().set_index("geo_id")
    res = results.toPandas()
    for geo, g in res[res.status == "ok"].groupby("geo_id"):
        best = g.sort_values(["mape", "config_id"]).iloc[0]
        assert tuned.loc[geo, "config_id"] == best.config_id


def test_geo_without_usable_test_weeks_has_null_accuracy(spark):
    import datetime as dt

    from mixcast.operators import training
    from mixcast.schema import LANDED_PANEL
    from mixcast.sources.panel import current_panel

    rng = np.random.default_rng(2)
    rows = []
    for w in range(1, 61):
        revenue = None if w > 48 else float(10000 + 100 * w + rng.normal(0, 50))
        rows.append(
            (7, "ABCD", w, "2021-01-04", revenue, *map(float, rng.uniform(100, 1000, 5)), 100.0,
             float(w % 2), 1.0 + w / 1000, 1.0 + 0.1 * math.sin(w), 0.0, dt.datetime(2021, 1, 1), "f")
        )
    panel = current_panel(spark.createDataFrame(rows, LANDED_PANEL))
    grid = spark.createDataFrame(
        [(c, ch, d, 2.0, True) for c, d in ((1, 0.3), (2, 0.6)) for ch in CHANNELS],
        "config_id int, channel string, decay double, hill_s double, fast boolean",
    )
    results = training.grid_search(panel, grid).toPandas()
    assert (results.status == "ok").all() and results.r2.isna().all()
    tuned = training.tune(panel, training.grid_search(panel, grid)).toPandas()
    assert tuned.status.tolist() == ["no_valid_config"]


def test_loo_job_counts_weeks_and_sums_pointwise_terms(spark, small_tables):
    out = jobs.loo(spark, small_tables).toPandas().set_index("geo_id")
    draws_geos = set(read_table(spark, small_tables, "posterior_draws").toPandas().geo_id)
    models = set(jobs.model_store_latest(spark, small_tables).toPandas().query("complete").geo_id)
    panel = jobs.panel_current(spark, small_tables).toPandas()
    assert set(out.index) == draws_geos & models
    for geo, row in out.iterrows():
        assert row.n_weeks == panel[(panel.geo_id == geo) & panel.revenue.notna()].shape[0]
        assert row.se >= 0 and 0 <= row.n_bad_k <= row.n_weeks
        assert row.p_loo >= -1e-6
