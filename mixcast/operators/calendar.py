"""Weekly calendar and seasonality controls per market."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcast.functions.dates import week_monday
from mixcast.schema import WEEKS_PER_YEAR

# Seasonality profiles as functions of u = 2*pi*(week - 1)/52.
SEASONALITY_PROFILES = {
    "standard": lambda u: 1 + 0.25 * F.sin(u - math.pi / 2) + 0.10 * F.sin(2 * u),
    "mediterranean": lambda u: 1 + 0.30 * F.sin(u - math.pi / 3) + 0.05 * F.cos(2 * u),
    "nordic": lambda u: 1 + 0.35 * F.sin(u - 0.6 * math.pi) - 0.10 * F.sin(2 * u),
    "eastern": lambda u: 1 + 0.28 * F.sin(u - math.pi / 2.5) + 0.12 * F.cos(2 * u),
    "mild": lambda u: 1 + 0.15 * F.sin(u - math.pi / 2),
}


def weeks(markets: DataFrame, n_weeks: int = 208) -> DataFrame:
    """One row per market and running week 1..n_weeks."""
    return markets.select("*", F.explode(F.sequence(F.lit(1), F.lit(n_weeks))).alias("week"))


def seasonality(profile: Column, week: Column) -> Column:
    """Seasonality index of a profile name, clipped to [0.5, 2]; unknown names give 1."""
    u = 2 * math.pi * (week - 1) / WEEKS_PER_YEAR
    name = F.lower(F.trim(profile))
    expr = None
    for key, fn in SEASONALITY_PROFILES.items():
        expr = (F.when(name == key, fn(u)) if expr is None else expr.when(name == key, fn(u)))
    value = expr.otherwise(F.lit(1.0))
    return F.least(F.greatest(value, F.lit(0.5)), F.lit(2.0))


def seasonality_index(markets: DataFrame, n_weeks: int = 208) -> DataFrame:
    w = weeks(markets, n_weeks)
    return w.select("market", "week", seasonality(F.col("seasonality_type"), F.col("week")).alias("seasonality"))


def calendar_spine(markets: DataFrame, n_weeks: int = 208) -> DataFrame:
    w = weeks(markets, n_weeks)
    return w.select(
        "market",
        "week",
        week_monday(F.col("week")).alias("date"),
        F.pow(F.col("trend_rate"), F.col("week") / F.lit(float(WEEKS_PER_YEAR))).alias("trend"),
    )
