"""Properties of the curves, carryover, metrics and quality rules on small
tables built here: limits, bounds, midpoints, invariances and rule failures."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from mixcast.functions.saturation import hill, hill_slope, logistic
from mixcast.operators import features, quality
from mixcast.schema import LANDED_PANEL
from mixcast.sources.panel import current_panel


def _values(spark, xs):
    return spark.createDataFrame([(float(x) if x is not None else None,) for x in xs], "x double")


def test_hill_bounds_midpoint_and_monotone(spark):
    xs = [None, -5, 0, 1, 5, 10, 20, 1e6]
    got = _values(spark, xs).select(hill(F.col("x"), F.lit(10.0), F.lit(2.0)).alias("h")).collect()
    h = [r.h for r in got]
    assert h[0] is None
    assert h[1] == 0.0 and h[2] == 0.0
    assert math.isclose(h[5], 0.5)
    assert all(0 <= v <= 1 for v in h[1:])
    assert all(a <= b for a, b in zip(h[1:], h[2:]))


def test_hill_slope_matches_difference_quotient(spark):
    row = _values(spark, [7.0]).select(
        hill_slope(F.col("x"), F.lit(10.0), F.lit(1.5)).alias("d"),
        ((hill(F.col("x") + 1e-6, F.lit(10.0), F.lit(1.5)) - hill(F.col("x"), F.lit(10.0), F.lit(1.5))) / 1e-6).alias("q"),
    ).first()
    assert math.isclose(row.d, row.q, rel_tol=1e-4)
    at_zero = _values(spark, [0.0]).select(hill_slope(F.col("x"), F.lit(10.0), F.lit(0.5)).alias("d")).first()
    assert at_zero.d is None


def test_logistic_midpoint_bounds_and_clamp(spark):
    got = _values(spark, [0.5, -1e9, 1e9, None]).select(
        logistic(F.col("x"), F.lit(2.0), F.lit(3.0), F.lit(0.5)).alias("v")
    ).collect()
    assert math.isclose(got[0].v, 1.0)
    assert 0.0 <= got[1].v < 1e-20 and math.isclose(got[2].v, 2.0)
    assert got[3].v is None


def test_carryover_profile_half_life_and_weights(spark):
    channels = spark.createDataFrame([("tv", 0.5), ("print", 0.0), ("ooh", 1.0)], "channel string, decay double")
    grid = spark.createDataFrame([("tv", 0.25)], "channel string, decay double")
    out = features.adstock_profile(channels, grid, lags=4).toPandas()
    tv = out[(out.channel == "tv") & (out.decay == 0.5)].sort_values("lag")
    assert math.isclose(tv.half_life.iloc[0], 1.0)
    assert list(tv.weight) == [1.0, 0.5, 0.25, 0.125]
    assert (out[out.channel == "print"].half_life == 0).all()
    assert out[out.channel == "ooh"].half_life.isna().all()
    assert len(out[(out.channel == "tv") & (out.decay == 0.25)]) == 4


def _scored(spark, pairs):
    return spark.createDataFrame([(1, y, p) for y, p in pairs], "geo_id long, revenue double, y_pred double")


T0 = dt.datetime(2021, 2, 1)


def _landed(weeks=10, overrides=None):
    """A clean two-geo panel; ``overrides`` maps (geo, week) to column changes."""
    overrides = overrides or {}
    rows = []
    for geo in (1, 2):
        for w in range(1, weeks + 1):
            r = {
                "geo_id": geo, "market": "ABCD", "week": w,
                "date": (dt.date(2021, 1, 4) + dt.timedelta(days=7 * (w - 1))).isoformat(),
                "revenue": 10000.0 + 500 * w + 300 * geo, "tv_spend": 900.0 + 10 * w, "facebook_spend": 500.0 + w,
                "search_spend": 300.0 + 5 * w, "ooh_spend": 200.0, "print_spend": 100.0,
                "competitor_price": 100.0, "events": float(w % 2), "trend": 1.0, "seasonality": 1.0,
                "promotions": 0.0, "loaded_at": T0 + dt.timedelta(days=w), "source_file": "f",
            }
            r.update(overrides.get((geo, w), {}))
            rows.append(tuple(r[f.name] for f in LANDED_PANEL.fields))
    return rows


@pytest.mark.parametrize(
    "change, rule",
    [
        ({"revenue": -1.0}, "revenue_positive"),
        ({"tv_spend": -50.0}, "spend_nonnegative_tv"),
        ({"events": 2.0}, "events_binary"),
        ({"seasonality": 5.0}, "seasonality_range"),
    ],
)
def test_value_rule_fails_on_its_corruption(spark, change, rule):
    clean = current_panel(spark.createDataFrame(_landed(), LANDED_PANEL))
    broken = current_panel(spark.createDataFrame(_landed(overrides={(1, 3): change}), LANDED_PANEL))
    before = quality.value_rules(clean).toPandas().set_index("rule")
    after = quality.value_rules(broken).toPandas().set_index("rule")
    assert before.failures.sum() == 0
    assert after.loc[rule, "failures"] == 1, after
    assert after.drop(index=rule).failures.sum() == 0


def test_gaps_and_bad_dates_are_found(spark):
    rows = [r for r in _landed() if not (r[0] == 2 and r[2] == 5)]
    panel = current_panel(spark.createDataFrame(rows, LANDED_PANEL))
    gaps = quality.consecutive_weeks(panel).toPandas().set_index("geo_id")
    assert bool(gaps.loc[1, "passed"]) and not bool(gaps.loc[2, "passed"])
    bad = spark.createDataFrame(_landed(overrides={(1, 2): {"date": "n/a"}, (2, 4): {"date": "2021-02-01"}}), LANDED_PANEL)
    out = quality.date_parsable(bad).toPandas().iloc[0]
    assert out.unparsable == 1 and out.week_mismatch == 1 and not out.passed
