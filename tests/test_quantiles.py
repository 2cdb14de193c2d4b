"""Exact quantiles against NumPy, with values that repeat many times."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from mixcast.operators import quantiles
from mixcast.operators.quantiles import exact_quantiles
from mixcast.session import cut_lineage


def test_repeated_values_match_numpy(spark):
    rng = np.random.default_rng(5)
    groups = {
        "one value": np.full(5000, 3.5),
        "mostly zero": np.where(rng.random(4001) < 0.74, 0.0, rng.normal(size=4001)),
        "few values": rng.integers(0, 4, 1002).astype(float),
        "all different": rng.normal(size=777),
        "single row": np.array([-1.0]),
    }
    rows = [(name, float(v)) for name, values in groups.items() for v in values] + [("one value", None), ("only null", None)]
    table = spark.createDataFrame(rows, "name string, x double").repartition(8)
    wanted = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "high": 1.0}
    got = {r["name"]: r for r in exact_quantiles(table, ["name"], "x", wanted).collect()}
    assert set(got) == set(groups)
    for name, values in groups.items():
        for column, q in wanted.items():
            assert np.isclose(got[name][column], np.quantile(values, q)), (name, column)


def test_only_values_near_the_quantiles_are_ordered(spark, monkeypatch):
    stored = []

    def counted(df):
        stored.append(cut_lineage(df))
        return stored[-1]

    monkeypatch.setattr(quantiles, "cut_lineage", counted)
    table = spark.range(200_000).select((F.col("id") % 2).alias("g"), (F.xxhash64("id") / 2.0**60).alias("x"))
    got = {r.g: (r.p25, r.p50) for r in exact_quantiles(table, ["g"], "x", {"p25": 0.25, "p50": 0.5}).collect()}
    assert max(t.count() for t in stored) < 20_000
    for g, rows in table.toPandas().groupby("g"):
        assert np.allclose(got[g], np.quantile(rows.x, [0.25, 0.5]), rtol=1e-12)


def test_odd_values_and_unknown_groups(spark):
    nan, inf = float("nan"), float("inf")
    groups = {"no numbers": [nan, nan], "ends with nan": [1.0, 2.0, nan], "no end": [-inf, 0.0, inf], "zeros": [-0.0, 0.0, 0.0, 1.0]}
    rows = [(name, v) for name, values in groups.items() for v in values] + [(None, 1.0), (None, 2.0)]
    got = exact_quantiles(spark.createDataFrame(rows, "name string, x double"), ["name"], "x", {"p50": 0.5}).collect()
    assert {r.name: str(r.p50) for r in got} == {"no numbers": "nan", "ends with nan": "2.0", "no end": "0.0", "zeros": "0.0"}
