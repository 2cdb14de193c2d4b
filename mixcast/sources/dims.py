"""Dimension tables: size-checked broadcast and normalised parameter tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.schema import CHANNELS

# Largest dimension table that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs on the (small) table itself. Beyond the limit the table is
    returned unmarked and the join falls back to a shuffle join chosen by
    Catalyst and adaptive execution.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_per_series(rows: DataFrame, per_series: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join weekly ``rows`` to a table with one row per series (models, scales).

    Both sides are hash-partitioned on the series key and the per-series side
    is the hash-join build side. The per-series table grows with the number of
    series, so it is never broadcast; and the weekly side, which adaptive
    execution might find small on a small run and broadcast, keeps its key
    partitioning, which the per-series windows that follow (carryover,
    medians) reuse without another shuffle.
    """
    return rows.join(per_series.hint("shuffle_hash"), keys, how)


def channel_params(channels: DataFrame) -> DataFrame:
    """Channel parameters with type names trimmed and lower-cased."""
    return channels.select(
        "channel",
        F.lower(F.trim("adstock_type")).alias("adstock_type"),
        "decay",
        "peak",
        F.lower(F.trim("saturation_type")).alias("saturation_type"),
        "hill_k",
        "hill_s",
        "logistic_l",
        "logistic_k",
        "logistic_x0",
        "floor_share",
    )


def channel_config(channels: DataFrame) -> dict[str, dict]:
    """Channel parameters as plan literals, keyed by channel name.

    The table holds one row per media channel; it sets lag offsets and curve
    shapes of the plan, so it is read once when the plan is built. Only the
    panel's channels are read, whatever else the table lists.
    """
    known = channel_params(channels).where(F.col("channel").isin(*CHANNELS)).dropDuplicates(["channel"])
    return {r["channel"]: r.asDict() for r in known.collect()}
