"""Time splits of each geo's weeks: hold-out and expanding-window folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, keys=("geo_id",), order: str = "week") -> DataFrame:
    """Add ``r`` (1-based row in week order) and ``n`` (rows in the series)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("r", F.row_number().over(w)).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy(*keys))
    )


def test_rows(n, ratio: float):
    """Rows held out: the last ``max(1, floor(n * ratio))``."""
    return F.greatest(F.lit(1), F.floor(n * F.lit(ratio)).cast("int"))


def temporal_split(panel: DataFrame, test_ratio: float = 0.2) -> DataFrame:
    """Label each geo's last ``max(1, floor(n * ratio))`` rows ``test``, the rest ``train``."""
    pos = with_position(panel)
    is_test = F.col("r") > F.col("n") - test_rows(F.col("n"), test_ratio)
    return pos.select(
        *panel.columns, F.when(is_test, F.lit("test")).otherwise(F.lit("train")).alias("split")
    )


def fold_step(n: Column, n_splits: int, min_train: int) -> Column:
    """Weeks in each fold's test block for a series of ``n`` weeks; not positive when the series is too short."""
    return F.floor((n - min_train) / n_splits).cast("int")


def walk_forward_folds(panel: DataFrame, n_splits: int = 5, min_train: int = 100) -> DataFrame:
    """Expanding folds: fold i trains on the first ``min_train + (i-1)*step`` rows
    and tests on the next ``step``, with ``step = (n - min_train) // n_splits``.

    Geos with ``step <= 0`` give no rows; rows after the last test block give none.
    """
    pos = with_position(panel)
    step = fold_step(F.col("n"), n_splits, min_train)
    folds = pos.where(step > 0).select(
        *panel.columns,
        "r",
        step.alias("step"),
        F.explode(F.sequence(F.lit(1), F.lit(n_splits))).alias("fold"),
    )
    train_end = min_train + (F.col("fold") - 1) * F.col("step")
    test_end = min_train + F.col("fold") * F.col("step")
    split = F.when(F.col("r") <= train_end, F.lit("train")).when(F.col("r") <= test_end, F.lit("test"))
    return folds.select(*panel.columns, "fold", split.alias("split")).where(F.col("split").isNotNull())
