"""Panels from CSV files, stored panels and bundles, and writers of intermediate results."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mixcast.operators import features, training
from mixcast.plans import jobs
from mixcast.schema import CHANNELS, LANDED_PANEL
from mixcast.sources import panel
from mixcast.sources.tables import read_table

# Made-up landed rows as CSV text.
NAMES = LANDED_PANEL.names
GOOD = {"geo_id": "1", "market": '" a""a, "', "week": "2", "date": "2021-01-11", "revenue": "0.1", "tv_spend": "NaN",
        "loaded_at": "2021-02-01 10:00:00.123456", "source_file": '"two\nlines"'}


def line(names, **values):
    return ",".join((GOOD | values).get(n, "") for n in names)


def test_writers_replace_what_they_stored(spark, small_tables, tmp_path):
    landed, markets = read_table(spark, small_tables, "geo_weeks"), read_table(spark, small_tables, "markets")
    flags = panel.quarantine(landed, markets)
    held = {(r.geo_id, r.week, r.loaded_at) for r in flags.collect()}
    passing = panel.passing_rows(landed, markets)
    assert passing.count() == sum((r.geo_id, r.week, r.loaded_at) not in held for r in landed.collect())
    winners = jobs.tune_all_geos(spark, small_tables)
    for write, table in ((panel.write_quarantine, flags), (training.write_tuning, winners)):
        path = str(tmp_path / write.__name__)
        write(table, path)
        write(table, path)
        assert spark.read.parquet(path).count() == table.count()


def test_long_grid_is_searched_in_blocks(spark, small_tables):
    """40,000 candidates (200,000 rows) for one geo agree with the same candidates searched alone."""
    panel_rows = jobs.panel_current(spark, small_tables)
    longest = panel_rows.groupBy("geo_id").count().orderBy(F.desc("count"), "geo_id").first()["geo_id"]
    one = panel_rows.where(F.col("geo_id") == longest)
    ids = spark.range(40_000).select(F.col("id").cast("int").alias("config_id"), (F.col("id") % 97 / 100).alias("decay"), (1 + F.col("id") % 5 / 4).alias("hill_s"))
    grid = ids.select("*", F.explode(F.array(*map(F.lit, CHANNELS))).alias("channel"))
    found = training.grid_search(one, grid)
    assert found.count() == 40_000
    some = sorted(map(tuple, found.where("config_id % 10000 = 7").collect()))
    alone = sorted(map(tuple, training.grid_search(one, grid.where("config_id % 10000 = 7")).collect()))
    assert [r[:3] for r in some] == [r[:3] for r in alone] and some[0][2] == "ok"
    assert all(abs(a - b) < 1e-9 for r, s in zip(some, alone) for a, b in zip(r[3:], s[3:]))
