"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    Only a local session (tests, a laptop) that names none gets a fresh local
    folder; on a cluster an unset folder is an error, since executors cannot
    read one machine's temporary directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can read and write")
    local = tempfile.mkdtemp(prefix="mixcast-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used after expensive, re-used stages (fits, features read by several
    outputs) so a lost executor recomputes from the stored table, not from the
    landed files. Writing a table computes ``df`` once; an RDD checkpoint would
    compute it twice (once to count, once to save) unless also cached.
    """
    import uuid

    path = scratch_path(df.sparkSession, f"stage-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path for an intermediate table under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), name)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in a local session's Python workers.

    Grouped pandas steps pickle references to functions of this package. In a
    local session the workers may not see the driver's import path, so a zip
    of the package is added once (``addPyFile``). On a cluster the package is
    installed on the executors or passed with ``--py-files``.
    """
    import importlib.util
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED or not _is_local(spark):
        return
    spec = importlib.util.find_spec("mixcast")
    if spec is None or not spec.submodule_search_locations:
        return
    root = list(spec.submodule_search_locations)[0]
    parent = os.path.dirname(root)
    target = os.path.join(tempfile.mkdtemp(prefix="mixcast-py-"), "mixcast.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
