"""Backtest summary, unclamped fit and the model store round trip."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from mixcast.plans import jobs
from mixcast.schema import CHANNELS


def test_backtest_summary_matches_folds(spark, small_tables):
    folds = jobs.walk_forward_backtest(spark, small_tables).toPandas()
    summary = jobs.backtest_summary(spark, small_tables).toPandas().set_index("geo_id")
    for geo, g in folds.groupby("geo_id"):
        ok = g[g.status == "ok"]
        row = summary.loc[geo]
        assert row.n_ok == len(ok) and row.n_error == len(g) - len(ok)
        if len(ok):
            assert math.isclose(row.mean_r2, ok.r2.mean(), rel_tol=1e-9)
        if len(ok) > 1:
            assert math.isclose(row.sd_mape, ok.mape.std(ddof=1), rel_tol=1e-9)


def test_clamped_fit_is_the_unclamped_fit_floored(spark, small_tables):
    raw = jobs.fit_ols_unclamped(spark, small_tables).toPandas().set_index(["geo_id", "param"]).value
    clamped = jobs.fit_ols(spark, small_tables).toPandas().set_index(["geo_id", "param"]).value
    assert set(raw.index) == set(clamped.index)
    floored = {"intercept", *(f"beta_{c}" for c in CHANNELS)}
    for (geo, param), v in raw.items():
        want = max(v, 0.0) if param in floored else v
        assert math.isclose(clamped[(geo, param)], want, rel_tol=1e-12, abs_tol=1e-15), (geo, param)


def test_store_roundtrip_predicts_the_same(spark, small_tables):
    store = os.path.join(tempfile.mkdtemp(prefix="roundtrip-"), "models")
    out = jobs.model_store_roundtrip(spark, small_tables, store).toPandas()
    assert len(out) == jobs.fit_ols(spark, small_tables).select("geo_id").distinct().count()
    assert (out.max_abs_diff.fillna(0) < 1e-6).all()
    stored = spark.read.parquet(store)
    newest = stored.groupBy("geo_id").agg(F.max("model_version").alias("v")).toPandas().set_index("geo_id").v
    for row in out.itertuples():
        assert newest[row.geo_id] == row.model_version


def test_holdout_per_split_against_numpy(spark, small_tables):
    import numpy as np

    from mixcast.sources.dims import channel_config
    from mixcast.sources.tables import read_table

    out = jobs.predict_holdout_per_split(spark, small_tables).toPandas()
    report = jobs.train_all_geos(spark, small_tables).toPandas().set_index("geo_id")
    coefs = jobs.fit_ols(spark, small_tables).toPandas()
    decays = {ch: c["decay"] for ch, c in channel_config(read_table(spark, small_tables, "channels")).items()}
    panel = jobs.panel_current(spark, small_tables).toPandas()
    for geo, g in out.groupby("geo_id"):
        used = g.dropna(subset=["revenue", "y_pred"])
        e = used.y_pred - used.revenue
        r2 = 1 - (e * e).sum() / ((used.revenue - used.revenue.mean()) ** 2).sum()
        assert math.isclose(r2, report.loc[geo, "r2"], rel_tol=1e-9)
        beta = coefs[coefs.geo_id == geo].set_index("param").value
        rows = panel[panel.geo_id == geo].sort_values("week")
        test = rows[rows.week.isin(g.week)]
        med = test.revenue.dropna().median()
        scale_rev = 1.0 if not med else med
        mu = np.full(len(test), beta["intercept"])
        for ch in CHANNELS:
            x = test[f"{ch}_spend"].fillna(0).clip(lower=0).to_numpy()
            a = np.zeros(len(x))
            for t in range(len(x)):
                a[t] = x[t] + (decays[ch] * a[t - 1] if t else 0.0)
            pos = a[a > 0]
            z = a / (np.median(pos) if len(pos) else 1.0)
            mu += beta[f"beta_{ch}"] * z * z / (1 + z * z)
        for c in ("seasonality", "trend", "events"):
            mu += beta[f"gamma_{c}"] * test[c].to_numpy()
        want = dict(zip(test.week, mu * scale_rev))
        for row in g.itertuples():
            assert math.isclose(row.y_pred_per_split, want[row.week], rel_tol=1e-9)


def test_validation_report_agrees_with_its_parts(spark, small_tables):
    report = jobs.validation_report(spark, small_tables).toPandas().set_index("geo_id")
    acc = jobs.metrics_by_geo(spark, small_tables).toPandas().set_index("geo_id")
    conv = jobs.convergence_report(spark, small_tables).toPandas().set_index("geo_id")
    cover = jobs.ppc_coverage(spark, small_tables).toPandas().set_index("geo_id")
    assert report.index.is_unique
    assert set(acc.index) <= set(report.index) and set(conv.index) <= set(report.index)
    for geo, row in report.iterrows():
        if geo in acc.index:
            assert math.isclose(row.r2, acc.loc[geo, "r2"]) and math.isclose(row.mape, acc.loc[geo, "mape"])
        if geo in conv.index:
            c = conv.loc[geo]
            assert bool(row.convergence_ok) == (c.n_rhat_issues == 0 and c.n_ess_issues == 0)
        else:
            assert row.convergence_ok is None or row.convergence_ok != row.convergence_ok
        if geo in cover.index:
            assert math.isclose(row.coverage_94, cover.loc[geo, "coverage_94"])
        assert row.summary.startswith(f"geo {geo}:")
