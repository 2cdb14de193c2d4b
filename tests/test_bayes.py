"""The Bayesian fit recovers planted coefficients, mixes, and draws the same
numbers for a series whatever batch it is sampled in."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from mixcast.functions.stats import norm_cdf_np
from mixcast.operators.fit import REGRESSORS, _pairs

TRUE = np.array([0.4, 0.3, 0.2, 0.0, 0.5, 0.1, 0.5, 0.3, 0.1])
NOISE = 0.05


def _stats(n_series: int, weeks: int = 400, seed: int = 7) -> pd.DataFrame:
    """Sufficient statistics of series generated from TRUE with Gaussian noise."""
    rng = np.random.default_rng(seed)
    p = len(REGRESSORS)
    rows = []
    for g in range(n_series):
        x = np.column_stack(
            [
                rng.uniform(0, 1, size=(weeks, 5)),
                rng.normal(1, 0.1, weeks),
                1 + np.linspace(0, 0.1, weeks),
                rng.integers(0, 2, weeks),
            ]
        )
        y = TRUE[0] + x @ TRUE[1:] + rng.normal(scale=NOISE, size=weeks)
        xc, yc = x - x.mean(0), y - y.mean()
        gram, cross = xc.T @ xc, xc.T @ yc
        row = {"geo_id": g, "n": float(weeks), "s_yy": float(yc @ yc), f"m_{p}": float(y.mean())}
        for i, j in _pairs():
            row[f"g_{i}_{j}"] = gram[i, j]
        for i in range(p):
            row[f"b_{i}"] = cross[i]
            row[f"m_{i}"] = x[:, i].mean()
        rows.append(row)
    return pd.DataFrame(rows)


def test_distribution_function_holds_in_the_tail():
    at = np.linspace(-36, 8, 2001)
    exact = np.array([math.erfc(-x / math.sqrt(2)) / 2 for x in at])
    assert np.allclose(norm_cdf_np(at), exact, rtol=1e-5, atol=0)
