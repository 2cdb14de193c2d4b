"""Forecasts, best budget splits, reports over the tuning grid, own-fit diagnostics and retraining."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pytest

from mixcast.operators import  quality, splits
from mixcast.plans import jobs
from mixcast.schema import CHANNELS, LANDED_PANEL
from mixcast.sources.tables import read_table


def test_optimum_spends_the_budget_and_earns_what_the_curves_say(spark, small_tables):
    out = jobs.budget_optimum(spark, small_tables).toPandas()
    asked = read_table(spark, small_tables, "budget_requests").toPandas().drop_duplicates("request_id").set_index("request_id")
    models = jobs.model_store_latest(spark, small_tables).toPandas().query("complete").set_index("geo_id")
    assert len(out)
    for request, rows in out.groupby("request_id"):
        assert rows.share_pct.sum() == 100 and set(rows.channel) == set(CHANNELS)
        row = asked.loc[request]
        assert math.isclose(rows.budget.sum(), row.total_budget)
        if not np.isnan(row.geo_id):
            m = models.loc[int(row.geo_id)]
            for r in rows.itertuples():
                z = r.budget / ((1 - m[f"decay_{r.channel}"]) * m[f"scale_{r.channel}"])
                want = m[f"beta_{r.channel}"] * m.scale_revenue * z * z / (1 + z * z)
                assert math.isclose(r.revenue, want, rel_tol=1e-9, abs_tol=1e-9)


def test_forecast_repeats_last_year_by_the_recurrence(spark, small_tables):
    out = jobs.revenue_forecast(spark, small_tables).toPandas()
    panel = jobs.panel_current(spark, small_tables).toPandas()
    models = jobs.model_store_latest(spark, small_tables).toPandas().query("complete").set_index("geo_id")
    assert set(out.geo_id) == set(models.index) & set(panel.geo_id)
    for geo, rows in list(out.groupby("geo_id"))[:4]:
        m, past = models.loc[geo], panel[panel.geo_id == geo].set_index("week").sort_index()
        last = past.index.max()
        assert sorted(rows.week) == list(range(last + 1, last + 53))
        carried = dict.fromkeys(CHANNELS, 0.0)
        got = rows.set_index("week").forecast
        for week in [*past.index, *range(last + 1, last + 53)]:
            source = week if week <= last else week - 52
            known = source in past.index
            for ch in CHANNELS:
                x = past.loc[source, f"{ch}_spend"] if known else 0.0
                carried[ch] = m[f"decay_{ch}"] * carried[ch] + (x if x > 0 else 0.0)
            if week <= last:
                continue
            if not known:
                assert np.isnan(got[week])
                continue
            y = m.intercept + m.gamma_trend * past.trend[last] ** (week / last)
            y += m.gamma_seasonality * past.seasonality[source] + m.gamma_events * past.events[source]
            for ch in CHANNELS:
                z = carried[ch] / m[f"scale_{ch}"]
                y += m[f"beta_{ch}"] * z * z / (1 + z * z)
            assert math.isclose(got[week], y * m.scale_revenue, rel_tol=1e-9)


def test_row_counts_flag_too_few_and_unlisted(spark):
    import datetime as dt

    def row(geo, market, week):
        return (geo, market, week, "2021-01-04", *[1.0] * 11, dt.datetime(2021, 1, 1), "f")

    landed = spark.createDataFrame([row(1, "AA", 1), row(1, " aa", 1), row(1, "AA", 2), row(2, "BB", 1)], LANDED_PANEL)
    markets = spark.createDataFrame([("AA",), ("CC",)], "market string")
    got = {(r.check_name, r.market): (r.observed, r.expected, r.passed) for r in quality.row_counts(landed, markets, 2).collect()}
    assert got == {
        ("rows", None): (4, 4, True),
        ("markets", None): (2, 2, True),
        ("weeks_per_market", "AA"): (2, 2, True),
        ("weeks_per_market", "BB"): (1, 2, False),
        ("weeks_per_market", "CC"): (0, 2, False),
    }


def test_tuning_report_places_the_best_three(spark, small_tables):
    report = jobs.tune_report(spark, small_tables).toPandas()
    grid = read_table(spark, small_tables, "search_grid").toPandas()
    assert len(report) == report.geo_id.nunique() * grid.config_id.nunique()
    for _, rows in report.groupby("geo_id"):
        best = rows[rows.status == "ok"].sort_values(["r2", "config_id"], ascending=[False, True]).head(3)
        assert rows.dropna(subset="place").sort_values("place").config_id.tolist() == best.config_id.tolist()
    one = report.iloc[0]
    tv = grid[(grid.config_id == one.config_id) & (grid.channel == "tv")].iloc[0]
    assert one.decay_tv == tv.decay and one.hill_s == tv.hill_s


def test_training_stops_on_unusable_columns():
    quality.require_columns(LANDED_PANEL)
    with pytest.raises(RuntimeError, match="trend"):
        quality.require_columns(type(LANDED_PANEL)([f for f in LANDED_PANEL if f.name != "trend"]))
