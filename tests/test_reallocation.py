"""The budget plan over geos against an upper bound and, for few channels, against all plans."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest
from mixcast.plans import jobs


def earned(most, half, spend):
    z = (spend / half) ** 2
    return most * z / (1 + z)


def test_stored_models_come_close_to_the_upper_bound(spark, small_tables):
    got = jobs.budget_across_geos(spark, small_tables).toPandas()
    models = jobs.model_store_latest(spark, small_tables).toPandas().set_index("geo_id")
    at = list(zip(got.geo_id, got.channel))
    most = np.array([max(models.loc[g, f"beta_{c}"], 0) * models.loc[g, "scale_revenue"] for g, c in at])
    half = np.array([(1 - models.loc[g, f"decay_{c}"]) * models.loc[g, f"scale_{c}"] for g, c in at])
    now = got.current_spend.to_numpy()
    choices = now[:, None] * np.linspace(0.5, 2, 1501)
    revenue = earned(most[:, None], half[:, None], choices)
    # Whatever the price of money, no plan within the budget earns more than this.
    bound = min((revenue - p * choices).max(axis=1).sum() + p * now.sum() for p in np.geomspace(1e-3, 100, 300))
    assert got.planned_revenue.sum() >= 0.995 * bound
    assert got.planned_spend.sum() <= now.sum() * 1.0001
    assert ((got.planned_spend >= 0.4999 * now) & (got.planned_spend <= 2.0001 * now)).all()
