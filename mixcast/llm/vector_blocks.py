"""Searches of many query vectors over all vectors, shared out as blocks of both.

The queries are dealt to blocks and the vectors to slices. Every task gets one
pair of them: it holds the queries of its block and sees the vectors of its
slice as a stream. Neither side passes through the driver, no task holds more
than one block, and a lost task is repeated alone. The plan has the same size
for any number of queries.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.llm.text import tidy

#: A task gets the queries of its block and the batches of its slice, and returns what it found.
Search = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

QUERIES_PER_BLOCK = 20_000
ROWS_PER_SLICE = (4096, 1_000_000)


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Arrays of whole numbers as rows; shorter ones are filled with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Cut batches where the task's pair or the kind of row changes."""
    for batch in batches:
        pair, asked = batch["_pair"].to_numpy(), batch["_asked"].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(pair) != 0) | (np.diff(asked.astype(int)) != 0)) + 1
        for start, end in itertools.pairwise([0, *cuts.tolist(), len(pair)]):
            if end > start:
                yield int(pair[start]), bool(asked[start]), batch.slice(start, end - start)


def search_blocks(rows: DataFrame, queries: DataFrame, search: Search, schema: str) -> DataFrame:
    """Run ``search`` for every block of ``queries`` and slice of ``rows``.

    Both tables have a ``vec_id``; their other columns reach ``search`` by
    name, null where the other table has none of that name. Without queries or
    rows there is no result.
    """
    spark = rows.sparkSession
    n, asked = rows.count(), queries.count()
    blocks = asked // QUERIES_PER_BLOCK + 1
    share = n * blocks // int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = n // int(np.clip(share, *ROWS_PER_SLICE)) + 1

    def dealt(salt: int, parts: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(parts))

    def every(parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    seen = rows.withColumn("_block", every(blocks)).withColumn("_slice", dealt(1, slices)).withColumn("_asked", F.lit(False))
    sent = queries.withColumn("_block", dealt(2, blocks)).withColumn("_slice", every(slices)).withColumn("_asked", F.lit(True))
    both = seen.unionByName(sent, allowMissingColumns=True)
    both = both.withColumn("_pair", (F.col("_block") * slices + F.col("_slice")).cast("int")).drop("_block", "_slice")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pair in itertools.groupby(_runs(batches), key=lambda r: r[0]):
            held = None
            for is_query, part in itertools.groupby(pair, key=lambda r: r[1]):
                if is_query:
                    held = pa.Table.from_batches([r[2] for r in part])
                elif held is not None:
                    yield from search(held, (r[2] for r in part))

    return (
        both.repartitionById(blocks * slices, "_pair").sortWithinPartitions("_pair", F.desc("_asked")).mapInArrow(tidy(run), schema)
    )
