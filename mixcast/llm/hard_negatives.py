"""Hard negatives for contrastive training: rows of other labels that an anchor likes nearly as much as its own.

An anchor's positives are its nearest rows of the same label by inner product.
For each of them, negatives are the nearest rows of other labels whose score
lies in a window below the positive's.

Scores are found by a vertical scan. Vectors are held by dimension, and an
anchor reads the dimensions in the order of its own largest components. After
every few dimensions, the least and the most that the others can still add
rule out candidates that can't reach a window or must overshoot it, so that
few are read to the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixcast.llm.exact_topk import Best
from mixcast.llm.vector_blocks import matrix, search_blocks
from mixcast.session import cut_lineage, ship_package

#: Dimensions read between two looks at the bounds.
STRIDE = 8

POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = "anchor_id long, positive_rank long, positive_id long, positive_score long, negative_id long, negative_score long"


class Columns:
    """A batch of vectors by dimension, with the range of every dimension."""

    def __init__(self, rows: np.ndarray) -> None:
        self.values = np.ascontiguousarray(rows.T)
        self.least, self.most = self.values.min(axis=1), self.values.max(axis=1)

    def between(self, query: np.ndarray, candidates: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
        """The candidates whose inner product with ``query`` lies in [low, high], and these products."""
        order = np.argsort(-np.abs(query), kind="stable")
        ends = query * self.least, query * self.most
        most, least = (np.append(np.cumsum(f(*ends)[order][::-1])[::-1], 0) for f in (np.maximum, np.minimum))
        scores = np.zeros(len(candidates), dtype=np.int64)
        for at in range(0, len(query), STRIDE):
            now = order[at : at + STRIDE]
            scores += query[now] @ self.values[now[:, None], candidates]
            rest = min(at + STRIDE, len(query))
            kept = (scores + most[rest] >= low) & (scores + least[rest] <= high)
            candidates, scores = candidates[kept], scores[kept]
            if not len(candidates):
                break
        return candidates, scores


def _result(rows: list[np.ndarray], names: str) -> Iterator[pa.RecordBatch]:
    """Found rows as one batch of whole numbers, with the column names of a schema."""
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(rows).T], names=names.split()[::2])


def mine(vectors: DataFrame, anchors: DataFrame, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """The hard negatives of every anchor and each of its positives.

    Both tables have ``vec_id`` (long), ``label`` (int) and ``vector`` (array
    of long); other columns are ignored. A positive is one of the ``positives``
    best-scoring rows of the anchor's label and another id. Its negatives are
    the ``negatives`` best-scoring rows of other labels whose score is between
    ``window`` percent of its own. Equal scores are ranked by id; fewer rows
    are returned where there are fewer.

    Rows with a null take no part, shorter vectors are filled with zeros, rows
    with the same id are separate candidates, and of anchors with the same id
    one is taken. Empty tables give no rows. Scores must fit in 64 bits.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``, ``positive_rank``.
    """
    ship_package(vectors.sparkSession)
    columns = ["vec_id", "label", "vector"]
    rows = cut_lineage(vectors.select(columns).dropna())
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    chosen = anchors.select(columns).dropna().groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("of"))
    asked = cut_lineage(chosen.select("vec_id", "of.label", "of.vector"))

    def batches(seen: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, Columns]]:
        for batch in seen:
            yield batch["vec_id"].to_numpy(), batch["label"].to_numpy(), Columns(matrix(batch["vector"], width))

    def find_positives(held: pa.Table, seen: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, labels, queries = held["vec_id"].to_numpy(), held["label"].to_numpy(), matrix(held["vector"], width)
        best = [Best(positives) for _ in own]
        for ids, label, held_columns in batches(seen):
            alike = {x: np.flatnonzero(label == x) for x in np.unique(labels)}
            for i, query in enumerate(queries):
                mine = alike[labels[i]]
                at, scores = held_columns.between(query, mine[ids[mine] != own[i]], best[i].floor(), np.inf)
                best[i].add(ids[at], scores)
        yield from _result([np.column_stack([np.full(len(b.ids), o), b.ids, b.scores]) for o, b in zip(own, best)], POSITIVES)

    def find_negatives(held: pa.Table, seen: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, labels, queries = held["vec_id"].to_numpy(), held["label"].to_numpy(), matrix(held["vector"], width)
        of, scored = held["positive_ids"].to_pylist(), held["positive_scores"].to_pylist()
        # Whole percents: score * 100 >= window * positive, solved for the score.
        windows = [[(-(-window[0] * p // 100), window[1] * p // 100) for p in s] for s in scored]
        best = [[Best(negatives) for _ in s] for s in scored]
        for ids, label, held_columns in batches(seen):
            other = {x: np.flatnonzero(label != x) for x in np.unique(labels)}
            for i, query in enumerate(queries):
                low = min(max(w[0], b.floor()) for w, b in zip(windows[i], best[i]))
                at, scores = held_columns.between(query, other[labels[i]], low, max(w[1] for w in windows[i]))
                for (least, most), b in zip(windows[i], best[i]):
                    inside = (scores >= max(least, b.floor())) & (scores <= most)
                    if inside.any():
                        b.add(ids[at[inside]], scores[inside])
        yield from _result(
            [
                np.column_stack([*np.tile([[o], [i], [p], [s]], len(b.ids)), b.ids, b.scores])
                for o, ps, ss, bs in zip(own, of, scored, best)
                for i, (p, s, b) in enumerate(zip(ps, ss, bs), start=1)
            ],
            NEGATIVES,
        )

    def best_of(found: DataFrame, keys: list[str], side: str, k: int) -> DataFrame:
        order = Window.partitionBy(keys).orderBy(F.desc(f"{side}_score"), f"{side}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = best_of(search_blocks(rows, asked, find_positives, POSITIVES), ["anchor_id"], "positive", positives)
    listed = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("near"))
    windows = asked.join(listed, "vec_id").select(
        *columns, F.col("near.positive_id").alias("positive_ids"), F.col("near.positive_score").alias("positive_scores")
    )
    found = search_blocks(rows, cut_lineage(windows), find_negatives, NEGATIVES)
    hard = best_of(found, ["anchor_id", "positive_rank"], "negative", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score", "positive_rank")
