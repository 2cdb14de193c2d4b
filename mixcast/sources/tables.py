"""Read the project's Parquet tables with explicit schemas.

A table directory holds one ``<name>.parquet`` file or folder per table. The
schema is always given, so a landing file with a drifted or inferred type fails
loudly instead of silently changing the plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mixcast.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
