"""Ageing of stored models and drivers of revenue change, restated with pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from mixcast.plans import jobs
from mixcast.schema import CHANNELS, CONTROLS, MODEL_PARAMS
from mixcast.sources.tables import read_table


@pytest.fixture(scope="module")
def panel(spark, small_tables):
    return jobs.panel_current(spark, small_tables).toPandas().sort_values(["geo_id", "week"])


def predictions(rows: pd.DataFrame, m: pd.Series) -> np.ndarray:
    y = m.intercept + sum(m[f"gamma_{c}"] * rows[c].to_numpy() for c in CONTROLS)
    for ch in CHANNELS:
        carried, a = [], 0.0
        for x in rows[f"{ch}_spend"]:
            a = m[f"decay_{ch}"] * a + (x if x > 0 else 0.0)
            carried.append(a)
        z = (np.array(carried) / m[f"scale_{ch}"]) ** 2
        y = y + m[f"beta_{ch}"] * z / (1 + z)
    return y * m.scale_revenue


def test_models_are_scored_on_later_weeks_only(spark, small_tables, panel):
    params = read_table(spark, small_tables, "model_params").toPandas().drop_duplicates()
    got = jobs.model_aging(spark, small_tables).toPandas().set_index(["geo_id", "model_version", "quarter"])
    seen = set()
    for (geo, version), rows in params.groupby(["geo_id", "model_version"]):
        model = rows.dropna(subset="value").set_index("param").value
        weeks = panel[panel.geo_id == geo]
        if not set(MODEL_PARAMS) - {"sigma"} <= set(model.index) or weeks.empty:
            continue
        starts = pd.Timestamp("2021-01-04") + pd.to_timedelta(7 * (weeks.week - 1), unit="D")
        age = starts - rows.trained_at.max()
        scored = pd.DataFrame({"y": weeks.revenue, "p": predictions(weeks, model), "quarter": age // pd.Timedelta(days=91) + 1})
        for quarter, part in scored[age > pd.Timedelta(0)].dropna().groupby("quarter"):
            r = got.loc[(geo, version, quarter)]
            seen.add((geo, version, quarter))
            assert r.n == len(part) and math.isclose(r.bias_pct, 100 * (part.p.sum() / part.y.sum() - 1), abs_tol=1e-4)
            usual = part[part.y != 0]
            assert math.isclose(r.mape, 100 * ((usual.p - usual.y) / usual.y).abs().mean(), rel_tol=1e-9)
    assert seen == set(got.index) and seen


def test_changes_add_up_to_revenue(spark, small_tables, panel):
    got = jobs.revenue_change_drivers(spark, small_tables).toPandas()
    scored = jobs.predict_stored(spark, small_tables).toPandas().dropna()
    last = panel.groupby("market").week.max()
    market = panel.drop_duplicates("geo_id").set_index("geo_id").market
    known = {(r.geo_id, r.week): r.revenue for r in scored.itertuples()}
    want: dict[str, list[float]] = {}
    for (geo, week), revenue in known.items():
        if last[market[geo]] - week < 52 and (geo, week - 52) in known:
            sums = want.setdefault(market[geo], [0.0, 0.0])
            sums[0] += known[geo, week - 52]
            sums[1] += revenue
    assert set(got.market) == set(want)
    for name, rows in got.groupby("market"):
        parts = rows.set_index("component")
        assert len(parts) == 11 and parts.change["base"] == 0
        assert np.allclose(parts.loc["revenue", ["previous", "latest"]].astype(float), want[name], atol=0.01)
        assert math.isclose(parts.change.drop("revenue").sum(), parts.change["revenue"], abs_tol=0.1)
