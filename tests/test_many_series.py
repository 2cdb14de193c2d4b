"""Many least-squares systems are solved at once, whatever their rank."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixcast.operators import fit, splits, training
from mixcast.schema import CHANNELS, CONTROLS
from mixcast.session import cut_lineage


def _sums(x: np.ndarray, y: np.ndarray):
    xc, yc = x - x.mean(axis=0), y - y.mean()
    return (xc.T @ xc)[None], (xc.T @ yc)[None], x.mean(axis=0)[None], np.array([y.mean()]), np.array([float(len(y))])


def test_sound_systems_are_solved_without_eigenvalues(monkeypatch):
    rng = np.random.default_rng(3)
    x = rng.normal(2, 1, (60, 8))
    y = 1 + x @ np.arange(8) + rng.normal(0, 0.1, 60)
    monkeypatch.setattr(np.linalg, "eigh", lambda *_: pytest.fail("an eigendecomposition is not needed"))
    want = np.linalg.lstsq(np.column_stack([np.ones(60), x]), y, rcond=None)[0]
    assert np.allclose(fit.least_squares(*_sums(x, y))[0], want)


def test_sound_and_deficient_systems_together():
    rng = np.random.default_rng(4)
    sound = rng.normal(2, 1, (60, 8))
    twin = sound.copy()
    twin[:, 3] = twin[:, 5]
    y = rng.normal(1, 1, 60)
    parts = [np.concatenate(p) for p in zip(_sums(sound, y), _sums(twin, y))]
    for got, x in zip(fit.least_squares(*parts), (sound, twin)):
        assert np.allclose(got, np.linalg.lstsq(np.column_stack([np.ones(60), x]), y, rcond=None)[0])


def test_constant_columns_share_the_level_with_the_intercept(monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(2, 1, (60, 8))
    x[:, 3], x[:, 6] = 0.0, 2.5
    y = rng.normal(1, 1, 60)
    want = np.linalg.lstsq(np.column_stack([np.ones(60), x]), y, rcond=None)[0]
    monkeypatch.setattr(np.linalg, "eigh", lambda *_: pytest.fail("an eigendecomposition is not needed"))
    assert np.allclose(fit.least_squares(*_sums(x, y))[0], want)


def _panel(spark, weeks: dict[int, int]):
    """Made-up weekly rows: so many weeks for each geo."""
    rng = np.random.default_rng(6)
    rows = [
        (geo, week, *(float(v) for v in rng.gamma(3, 100, 1 + len(CHANNELS))), float(rng.random()), 1 + week / 500, float(week % 9 == 0))
        for geo, n in weeks.items()
        for week in range(1, n + 1)
    ]
    kinds = ", ".join(f"{c} double" for c in ("revenue", *(f"{ch}_spend" for ch in CHANNELS), *CONTROLS))
    return spark.createDataFrame(rows, f"geo_id long, week int, {kinds}")


def test_best_candidates_are_placed_where_they_are_found(spark, monkeypatch):
    panel = _panel(spark, {1: 60, 2: 80, 3: 5})
    ids = spark.range(1, 31).select(F.col("id").cast("int").alias("config_id"), (F.col("id") % 15 / 20).alias("decay"), F.lit(2.0).alias("hill_s"))
    grid = ids.select("*", F.explode(F.array(*map(F.lit, CHANNELS))).alias("channel"))
    report = training.tuning_report(training.grid_search(panel, grid, places=3), grid)
    assert "Window" not in report._jdf.queryExecution().optimizedPlan().toString()
    rows = {(r.geo_id, r.config_id): r for r in report.collect()}
    assert len(rows) == 90
    for geo in (1, 2):
        best = sorted((r for r in rows.values() if r.geo_id == geo), key=lambda r: (-r.r2, r.config_id))
        assert [r.place for r in best] == [1, 2, 3] + [None] * 27
    assert {(r.status, r.r2, r.place) for r in rows.values() if r.geo_id == 3} == {("error", None, None)}
    monkeypatch.setattr(training, "BLOCK_CANDIDATES", 10)
    in_blocks = training.tuning_report(training.grid_search(panel, grid, places=3), grid).collect()
    assert {(r.geo_id, r.config_id): r.place for r in in_blocks} == {k: r.place for k, r in rows.items()}


def test_training_sums_come_from_gathered_weeks(spark):
    """The sums behind the Bayesian fit need no windows over the weeks, and equal those of the table of features."""
    rows = _panel(spark, {1: 150, 2: 31, 3: 3})
    missing = (F.col("geo_id") == 1) & (F.col("week") % 7 == 0)
    panel = rows.withColumn("revenue", F.when(~missing, F.col("revenue"))).withColumn("trend", F.when(F.col("week") != 5, F.col("trend")))
    decays = dict.fromkeys(CHANNELS, 0.3)
    found = training.train_stats(panel, decays)
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
    feats = fit.fit_features(fit.carried(splits.temporal_split(panel), decays), ["geo_id"])
    want = fit.sufficient_stats(feats, ["geo_id"]).toPandas().set_index("geo_id").sort_index()
    have = found.toPandas().set_index("geo_id").sort_index()
    assert list(have.index) == list(want.index) == [1, 2, 3] and set(have) == set(want)
    assert np.allclose(have[want.columns].to_numpy(float), want.to_numpy(float), rtol=1e-9, atol=1e-9)


def test_training_builds_the_panel_once(spark, monkeypatch):
    plans = []

    def stored(table):
        plans.append(table._jdf.queryExecution().optimizedPlan().toString())
        return cut_lineage(table)

    monkeypatch.setattr(training, "cut_lineage", stored)
    weeks = _panel(spark, {1: 60, 2: 80, 3: 5}).withColumn("market", F.lit("AA"))
    no_week = weeks.where("geo_id = 1 and week = 3").withColumn("week", F.lit(None).cast("int"))
    report = training.train_report(weeks.unionByName(no_week), dict.fromkeys(CHANNELS, 0.5))
    plans.append(report._jdf.queryExecution().optimizedPlan().toString())
    assert ["Union" in plan for plan in plans] == [True, False, False]
    assert {r.geo_id: r.status for r in report.collect()} == {1: "ok", 2: "ok", 3: "error"}
