"""Null-safe numeric helpers for ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass unchanged."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def div_or_null(num: Column, den: Column) -> Column:
    """``num / den``, NULL when ``den`` is 0 or NULL."""
    return F.when(den != 0, num / den)


def clean_spend(c: Column) -> Column:
    """Spend as the model sees it: NULL, NaN and refunds (negative) count as 0."""
    return F.when(c.isNull() | F.isnan(c) | (c < 0), F.lit(0.0)).otherwise(c)


def round_half_up(c: Column, places: int) -> Column:
    """Decimal rounding, halves away from zero (Spark ``round``)."""
    return F.round(c, places)
