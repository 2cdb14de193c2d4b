"""Stored tables round-trip, reruns replace what they should, the quality gate
stops on errors, and the jobs hold their keys on the odd table set (nulls,
repeated rows, repeated keys)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mixcast.operators import  scoring, training
from mixcast.plans import jobs
from mixcast.schema import CHANNELS
from mixcast.sources import panel as panel_src
from mixcast.sources.dims import channel_config
from mixcast.sources.tables import read_table
from tests.compare import same_rows, spark_rows


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="store-test-")


def _unique(df, keys):
    return df.groupBy(*keys).count().where("count > 1").count() == 0


def test_panel_is_unique_and_rerun_replaces(spark, small_tables, out):
    current = jobs.panel_current(spark, small_tables)
    path = os.path.join(out, "panel")
    panel_src.write_panel(current, path)
    panel_src.write_panel(current, path)
    back = spark.read.parquet(path)
    assert back.count() == current.count()
    assert same_rows(spark_rows(back.select(*current.columns)), spark_rows(current)) is None
    assert {f.name for f in os.scandir(path) if f.is_dir()} == {
        f"market={m}" for m in [r[0] for r in current.select("market").distinct().collect()]
    }


def test_model_versions_append_and_reload(spark, small_tables, out):
    coefs = jobs.fit_ols(spark, small_tables)
    config = channel_config(read_table(spark, small_tables, "channels"))
    decay_rows = F.inline(
        F.array(*(F.struct(F.lit(f"decay_{ch}").alias("param"), F.lit(c["decay"]).alias("value")) for ch, c in config.items()))
    )
    rows = coefs.unionByName(coefs.select("geo_id").distinct().select("geo_id", decay_rows))
    store = os.path.join(out, "models")
    scoring.write_models(scoring.model_versions(rows, "ols", 1), store)
    scoring.write_models(scoring.model_versions(rows, "ols", 2), store)
    stored = spark.read.parquet(store)
    assert stored.select("model_version").distinct().count() == 2
    latest = scoring.stored_models(stored)
    assert latest.count() == coefs.select("geo_id").distinct().count()
    assert latest.where("model_version = 2").count() == latest.count()


def test_run_report_is_stamped(spark, small_tables, out):
    report = jobs.train_all_geos(spark, small_tables)
    path = os.path.join(out, "runs")
    training.write_run_report(report, path, "2024-01-01_00-00")
    training.write_run_report(report, path, "2024-01-08_00-00")
    back = spark.read.parquet(path)
    assert back.select("run_id").distinct().count() == 2
    assert back.count() == 2 * report.count()


def test_training_stops_on_failed_error_checks(spark, small_tables):
    panel = panel_src.current_panel(read_table(spark, small_tables, "geo_weeks"))
    decays = {ch: 0.5 for ch in CHANNELS}
    columns = "check string, level string, passed boolean"
    failed = spark.createDataFrame([("no_nulls", "error", False), ("revenue_varies", "warning", False)], columns)
    with pytest.raises(RuntimeError, match="no_nulls"):
        training.train_report(panel, decays, checks=failed)
    assert training.train_report(panel, decays, checks=failed.where("level = 'warning'")).count() > 0


@pytest.mark.parametrize(
    "name, keys",
    [
        ("panel_current", ["geo_id", "week"]),
        ("train_all_geos", ["geo_id"]),
        ("channel_roi", ["geo_id", "channel"]),
        ("model_store_latest", ["geo_id"]),
        ("metrics_by_geo", ["geo_id"]),
        ("budget_with_floors", ["request_id", "channel"]),
        ("run_summary", ["market"]),
        ("tune_all_geos", ["geo_id"]),
    ],
)
def test_odd_tables_keep_keys(spark, odd, name, keys):
    df = getattr(jobs, name)(spark, odd)
    assert _unique(df, keys), name
