"""Shared and own fits against a general solver of the same problem."""

from __future__ import annotations

import numpy as np
import pytest

from mixcast.operators import fit
from mixcast.plans import jobs
from mixcast.schema import CHANNELS
from mixcast.session import cut_lineage


def non_negative(x: np.ndarray, y: np.ndarray, bounded: np.ndarray) -> np.ndarray:
    """Least squares with ``bounded`` coefficients not below 0: drop and readmit one column at a time."""
    used = ~bounded
    while True:
        beta = np.zeros(x.shape[1])
        beta[used] = np.linalg.lstsq(x[:, used], y, rcond=None)[0]
        while (beta[bounded & used] < -1e-12).any():
            # Walk from the last allowed point towards the free fit until a coefficient meets 0.
            falls = bounded & used & (beta < 0)
            share = np.where(falls, last / np.where(falls, last - beta, 1.0), np.inf)
            last = last + share.min() * (beta - last)
            used &= ~(bounded & (last <= 1e-14))
            beta = np.zeros(x.shape[1])
            beta[used] = np.linalg.lstsq(x[:, used], y, rcond=None)[0]
        last = beta
        gain = np.where(bounded & ~used, x.T @ (y - x @ beta), -np.inf)
        if gain.max() <= 1e-9:
            return beta
        used[gain.argmax()] = True


@pytest.fixture(scope="module")
def features(spark, small_tables):
    panel = jobs.panel_current(spark, small_tables)
    config = jobs._config(spark, small_tables)
    return cut_lineage(jobs.training_features(panel, config)).toPandas()


def nrmse(rows, beta, geo_base):
    names = [*(f"h_{ch}" for ch in CHANNELS), "seasonality", "trend", "events"]
    p = (geo_base + rows[names].to_numpy(dtype=float) @ beta) * rows.scale_revenue
    ok = p.notna() & rows.revenue.notna()
    y = rows.revenue[ok]
    return np.sqrt(((p[ok] - y) ** 2).mean()) / (y.max() - y.min())


def test_fits_match_a_general_solver(spark, small_tables, features, tmp_path):
    got = jobs.fit_market_shared(spark, small_tables, str(tmp_path)).toPandas().set_index("geo_id")
    assert set(got.index) == set(features.geo_id)
    names = list(fit.REGRESSORS)
    usable = features[(features.split == "train") & features[[*names, "y"]].notna().all(axis=1)]
    market = features.sort_values("week").groupby("geo_id").market.last()
    bounded = np.array([True] * 5 + [False] * 3)
    for code in market.unique():
        geos = [g for g in market.index[market == code] if (usable.geo_id == g).any()]
        rows = usable[usable.geo_id.isin(geos)]
        own_base = np.stack([(rows.geo_id == g).to_numpy(dtype=float) for g in geos], axis=1)
        x = np.hstack([rows[names].to_numpy(dtype=float), own_base])
        beta = non_negative(x, rows.y.to_numpy(), np.array([*bounded, *[True] * len(geos)]))
        for i, geo in enumerate(geos):
            r = got.loc[geo]
            mine = usable[usable.geo_id == geo]
            test = features[(features.geo_id == geo) & (features.split == "test")]
            assert r.market == code and r.n_train == len(mine)
            assert np.isclose(r.shared_nrmse, nrmse(test, beta[:8], beta[8 + i]), rtol=1e-5)
            if len(mine) >= 9:
                x1 = np.hstack([mine[names].to_numpy(dtype=float), np.ones((len(mine), 1))])
                alone = non_negative(x1, mine.y.to_numpy(), np.array([*bounded, True]))
                assert np.isclose(r.own_nrmse, nrmse(test, alone[:8], alone[8]), rtol=1e-5)
                assert r.better == ("shared" if r.shared_nrmse < r.own_nrmse else "own")
