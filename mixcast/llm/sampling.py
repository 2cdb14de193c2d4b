"""Size-bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` distinct values of ``key``, picked by hash, so reruns agree.

    Each partition keeps its own ``size`` smallest hashes before they meet.
    """
    return df.select(key).distinct().orderBy(F.xxhash64(F.lit("sample"), key), key).limit(size)
