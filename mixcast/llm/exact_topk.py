"""Exact top-k search by inner product, with pivots to skip most candidates.

Distances from every vector to a few pivots are computed once. By the triangle
inequality, the largest difference between the query's and a candidate's
distances to a pivot is a lower bound of their own distance, and with the
lengths of both it gives an upper bound of their inner product. Candidates are
evaluated in the order of that bound until no remaining one can reach the
query's k-th best score, so nothing is missed.

Blocks of queries meet slices of the vectors in tasks of bounded size, each of
which leaves its best candidates; these are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcast.llm.sampling import bounded_sample
from mixcast.llm.vector_blocks import matrix, search_blocks
from mixcast.session import cut_lineage, ship_package

PIVOTS = 32
# Candidates evaluated before the bound is looked at again.
STEP = 256


def scaled(vector: Column, factor: int) -> Column:
    """Each component times ``factor``, rounded down; null if a component is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    rows, pivots = rows.astype(float), pivots.astype(float)
    squares = (rows**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


class Best:
    """The k best candidates seen so far for one query; ties go to the smaller id."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.ids = self.scores = np.zeros(0, dtype=np.int64)

    def floor(self) -> float:
        return float(self.scores[-1]) if len(self.scores) == self.k else -np.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        kept = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[kept], scores[kept]


def search(best: Best, query: np.ndarray, own: int, ids: np.ndarray, rows: np.ndarray, bound: np.ndarray) -> None:
    """Evaluate candidates in the order of their bound until none can enter ``best``."""
    possible = np.flatnonzero((bound >= best.floor()) & (ids != own))
    order = possible[np.argsort(-bound[possible])]
    for at in range(0, len(order), STEP):
        now = order[at : at + STEP]
        if bound[now[0]] < best.floor():
            return
        best.add(ids[now], rows[now] @ query)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of every query with all rows of other ids.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long); other
    columns are ignored. Rows with a null are left out, shorter vectors are
    filled with zeros, and of queries with the same id one is taken. Empty
    tables give no rows. Returns ``query_id``, ``rank``, ``vec_id``, ``score``;
    equal scores are ranked by id.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select("vec_id", "vector").dropna()
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    sample = rows.join(F.broadcast(bounded_sample(rows, "vec_id", PIVOTS)), "vec_id").groupBy("vec_id").agg(F.min("vector").alias("v"))
    pivots = _matrix(sample.toPandas()["v"], width)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = _distances(matrix(batch["vector"], width), pivots)
            starts = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(pivots))
            yield batch.append_column("distances", pa.ListArray.from_arrays(starts, pa.array(measured.ravel())))

    # The pivot table: every vector with its distances to the pivots.
    table = cut_lineage(rows.mapInArrow(measure, "vec_id long, vector array<long>, distances array<double>"))
    first = queries.select("vec_id", "vector").dropna().groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = cut_lineage(first.mapInArrow(measure, table.schema))

    def opened(part: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        held = matrix(part["vector"], width)
        distances = part["distances"].combine_chunks() if isinstance(part, pa.Table) else part["distances"]
        return part["vec_id"].to_numpy(), held, (held.astype(float) ** 2).sum(1), distances.flatten().to_numpy().reshape(len(held), -1)

    def find(held: pa.Table, seen: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, wanted, lengths, to_pivots = opened(held)
        best = [Best(k) for _ in query_ids]
        for batch in seen:
            ids, candidates, own_lengths, own_distances = opened(batch)
            for i, query in enumerate(wanted):
                least = np.abs(own_distances - to_pivots[i]).max(1)
                bound = (lengths[i] + own_lengths - least**2) / 2
                bound += 1e-6 * (lengths[i] + own_lengths) + 1  # rounding must not hide a candidate
                search(best[i], query, query_ids[i], ids, candidates, bound)
        found = [np.repeat(query_ids, [len(b.ids) for b in best]), *(np.concatenate(x) for x in zip(*((b.ids, b.scores) for b in best)))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["query_id", "vec_id", "score"])

    found = search_blocks(table, asked, find, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
