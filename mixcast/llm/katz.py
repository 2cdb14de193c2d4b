"""Score texts with a Katz backoff n-gram model learned from the same corpus.

A word's probability comes from the longest history seen with it in training:
its count, discounted by Good-Turing, over the history's total. What discounting
frees is left to words not seen after that history, in proportion to their
probability after the next shorter one, with a weight that makes the sum exactly
one.

Counts and weights live in tables spread over hash ranges of the n-gram. Texts
are stored in compressed blocks. Every block asks each range for its distinct
n-grams at once, as packed arrays, and gets the answers in the same order. So
what moves grows with the corpus but is a few bytes per distinct n-gram, and a
frequent word is one entry per block, not one row per occurrence. A task holds
one block with its answers, or one range's questions.

Within a range an n-gram is known by 40 bits of its hash. There are four times as
many ranges as input partitions, so a range's size, and with it the chance of two
n-grams being taken for one (about one in a million), stays the same however
large the corpus is.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcast.llm.text import chunks, mix, pair, prepare, release_memory, separators, tidy, word_hashes
from mixcast.session import cut_lineage

#: Counts above this are not discounted.
RELIABLE = 5

_END, _START = mix(np.array([101, 102], dtype=np.uint64))
_ASKED = "block long, level int, place int, keys binary, values binary"
_ANSWERS = "block long, level int, place int, answer binary"
# Place of a block's own texts among its answers.
_TEXTS = -1

#: Characters of text that are turned into n-grams at a time.
BLOCK_CHARS = 3_000_000


def _blocks(rows: Iterable) -> Iterator[list]:
    """Runs of rows with about ``BLOCK_CHARS`` characters of text (the second field)."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[1] or "") + 1
        if size >= BLOCK_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


class Block:
    """Some texts as n-grams of every order up to ``order``."""

    def __init__(self, texts: Iterable[str | None], learned: np.ndarray, order: int) -> None:
        words, counts = [], []
        for part in chunks(texts):
            found, sizes = word_hashes(part, separators("space"))
            ends = np.cumsum(sizes)
            words.append(np.insert(found, ends, _END))
            counts.append(sizes + 1)
        none = np.zeros(0, dtype=np.int64)
        words = np.concatenate(words) if words else none.astype(np.uint64)
        self.sizes = np.concatenate(counts) if counts else none
        self.first = np.cumsum(self.sizes) - self.sizes
        weight = np.repeat(learned, self.sizes)
        self.keys, self.at, self.counts, self.history = [], [], [], []
        grams = words
        for level in range(order):
            if level:
                before = np.roll(grams, 1)
                before[self.first] = _START
                self.history.append(np.unique(before, return_inverse=True))
                grams = pair(before, words)
            keys, at = np.unique(grams, return_inverse=True)
            self.keys.append(keys)
            self.at.append(at)
            self.counts.append(np.bincount(at, weights=weight, minlength=len(keys)).astype(np.int32))


def _cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each hash range begins among sorted keys."""
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])


def _ask(block: int, level: int, keys: np.ndarray, values: np.ndarray, ranges: int) -> pd.DataFrame:
    """One row for every hash range that some of the sorted ``keys`` belong to."""
    short = np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5])
    cuts = _cuts(keys, ranges)
    places = np.flatnonzero(np.diff(cuts))
    spans = [slice(cuts[p], cuts[p + 1]) for p in places]
    asked = {"keys": [short[s].tobytes() for s in spans], "values": [values[s].tobytes() for s in spans]}
    return pd.DataFrame({"block": block, "level": level, "place": places, **asked})


def _grouped(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    """Entry of each asked key, where each block's keys begin, number of entries, first asking block's places."""
    short = np.frombuffer(b"".join(group["keys"]), dtype=np.uint8).reshape(-1, 5)
    keys = np.zeros((len(short), 8), dtype=np.uint8)
    keys[:, :5] = short
    entries, first, at = np.unique(keys.view("<u8").ravel(), return_index=True, return_inverse=True)
    return at, np.cumsum([0, *(len(k) // 5 for k in group["keys"])]), len(entries), first


def _answers(group: pd.DataFrame, ends: np.ndarray, answer: np.ndarray) -> pd.DataFrame:
    pack = zstandard.ZstdCompressor(level=1).compress
    parts = [pack(answer[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
    return group[["block", "level", "place"]].assign(answer=parts)


def _total_counts(group: pd.DataFrame) -> pd.DataFrame:
    """Twice the count of each n-gram in all training texts, plus one for the first block that asks; and counts of counts."""
    group = group.sort_values("block")
    at, ends, n, first = _grouped(group)
    total = np.bincount(at, weights=np.frombuffer(b"".join(group["values"]), "<i4"), minlength=n).astype(np.int64)
    answer = 2 * total[at]
    answer[first] += 1
    out = _answers(group, ends, answer.astype("<i8"))
    seen = [int((total == r).sum()) for r in range(1, RELIABLE + 2)]
    blank = [[0] * len(seen)] * (len(out) - 1)
    return out.assign(
        tokens=[int(total.sum()), *[0] * (len(out) - 1)], types=[int((total > 0).sum()), *[0] * (len(out) - 1)], seen=[seen, *blank]
    )


def _history_weights(group: pd.DataFrame) -> pd.DataFrame:
    """Logarithms of each history's total and backoff weight, from the sums over its distinct n-grams."""
    group = group.sort_values("block")
    at, ends, n, _ = _grouped(group)
    sums = np.frombuffer(b"".join(group["values"]), "<f4").reshape(-1, 3)
    count, discounted, lower = (np.bincount(at, weights=sums[:, i], minlength=n) for i in range(3))
    left = np.maximum(count - discounted, 0.5)
    total = discounted + left
    weight = np.where(count > 0, np.log10(left / total) - np.log10(np.maximum(1 - lower, 1e-9)), 0.0)
    return _answers(group, ends, np.stack([np.log10(total), weight], axis=1).astype("<f4")[at])


def discounts(seen: list[int]) -> np.ndarray:
    """Good-Turing factors for counts 0 to ``RELIABLE``, from how many n-grams have each count.

    Where a sample is too small for the estimate to lie between 0 and 1, half a
    count is taken off instead.
    """
    out = np.ones(RELIABLE + 1)
    top = (RELIABLE + 1) * seen[RELIABLE] / seen[0] if seen[0] else 1.0
    for r in range(1, RELIABLE + 1):
        estimate = (r + 1) * seen[r] / seen[r - 1] / r if seen[r - 1] else 0.0
        factor = (estimate - top) / (1 - top) if top < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return out


class Model:
    """Corpus totals: tokens, distinct words, and discounts per order."""

    def __init__(self, rows: list) -> None:
        by_level = {r["level"]: r for r in rows}
        self.tokens, self.types = (by_level[0]["tokens"], by_level[0]["types"]) if rows else (0, 0)
        self.discounts = [discounts(by_level[i]["seen"]) for i in sorted(by_level)]
        self.known = 0.0  # discounted tokens that known words keep
        if rows:
            few = [r * n for r, n in enumerate(by_level[0]["seen"][:RELIABLE], 1)]
            self.known = self.tokens - sum(few) + float(np.dot(few, self.discounts[0][1:]))

    def reduced(self, level: int, count: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return np.where(count > RELIABLE, 1.0, self.discounts[level][np.minimum(count, RELIABLE)]) * count


def _sorted_answers(answers: list, level: int, kind: str) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join(unpack(a) for lv, _, a in sorted(answers) if lv == level), dtype=kind)


def _probabilities(block: Block, model: Model, answers: list, order: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per order so far, each token's log10 probability; and the answered counts of distinct n-grams."""
    counts = [_sorted_answers(answers, level, "<i8") for level in range(len(block.keys))]
    total = [c >> 1 for c in counts]
    left = max(model.tokens - model.known, 0.5)
    share = np.where(total[0] > 0, model.reduced(0, total[0]), left) / (model.known + left)
    out = [np.log10(share)[block.at[0]]]
    for level in range(1, order):
        weights = _sorted_answers(answers, -level, "<f4").reshape(-1, 2)[block.history[level - 1][1]].astype(float)
        count = total[level][block.at[level]]
        seen = np.log10(np.where(count > 0, model.reduced(level, count), 1.0)) - weights[:, 0]
        out.append(np.where(count > 0, seen, weights[:, 1] + out[-1]))
    return out, counts


def _stored_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a partition as compressed blocks."""
    pack = zstandard.ZstdCompressor(level=1).compress
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for block in _blocks(rows):
        yield pa.RecordBatch.from_pydict({"texts": [pack(pickle.dumps(block))]})


def _rows_of(stored: bytes) -> list[tuple]:
    return pickle.loads(zstandard.ZstdDecompressor().decompress(stored))


def _opened(group: pd.DataFrame) -> tuple[list[tuple], list[tuple]]:
    """A block's rows, and the answers to what it asked."""
    own = group["place"] == _TEXTS
    answers = group.loc[~own, ["level", "place", "answer"]].itertuples(index=False, name=None)
    return _rows_of(group.loc[own, "answer"].iloc[0]), list(answers)


def score(docs: DataFrame, learn: Column, order: int = 2) -> DataFrame:
    """Score all rows (``doc_id``, ``text``) with a model of those where ``learn`` is true.

    Words are separated by ASCII white space, with ASCII letters in lower case;
    an end token closes each text. Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability with add-one counts of single words) and ``score``
    (log10 probability under the model). Null texts count as empty; without
    training texts every token has the probability of an unknown word.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learn, F.lit(False)).alias("learn"))
    ranges = 4 * rows.rdd.getNumPartitions() or 1
    stored = cut_lineage(
        rows.mapInArrow(tidy(_stored_blocks), "texts binary").select(F.monotonically_increasing_id().alias("block"), "texts")
    )

    def block_of(rows: list) -> Block:
        return Block([r[1] for r in rows], np.array([r[2] for r in rows], dtype=float), order)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, texts in zip(batch["block"], batch["texts"]):
                block = block_of(_rows_of(texts))
                for level, (keys, counts) in enumerate(zip(block.keys, block.counts)):
                    yield _ask(number, level, keys, counts.astype("<i4"), ranges)

    counted = cut_lineage(
        stored.mapInPandas(tidy(count), _ASKED)
        .groupBy("level", "place")
        .applyInPandas(_total_counts, f"{_ANSWERS}, tokens long, types long, seen array<long>")
    )
    totals = counted.groupBy("level").agg(
        F.sum("tokens").alias("tokens"),
        F.sum("types").alias("types"),
        F.array(*(F.sum(F.col("seen")[i]) for i in range(RELIABLE + 1))).alias("seen"),
    )
    model = Model(totals.collect())
    own = stored.select("block", F.lit(0).alias("level"), F.lit(_TEXTS).alias("place"), F.col("texts").alias("answer"))
    answered = own.unionByName(counted.select("block", "level", "place", "answer"))

    def weigh(level: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def asked_weights(group: pd.DataFrame) -> pd.DataFrame:
            rows, answers = _opened(group)
            block = block_of(rows)
            lower, counts = _probabilities(block, model, answers, level)
            histories, at = block.history[level - 1]
            first = np.flatnonzero((counts[level] & 1 == 1) & (counts[level] > 1))
            example = np.zeros(len(block.keys[level]), dtype=np.int64)
            example[block.at[level]] = np.arange(len(at))
            token = example[first]
            seen = counts[level][first] >> 1
            values = (seen, model.reduced(level, seen), 10.0 ** lower[-1][token])
            sums = [np.bincount(at[token], weights=v, minlength=len(histories)) for v in values]
            asked = _ask(int(group["block"].iloc[0]), -level, histories, np.stack(sums, axis=1).astype("<f4"), ranges)
            release_memory()
            return asked

        return asked_weights

    for level in range(1, order):
        asked = answered.groupBy("block").applyInPandas(weigh(level), _ASKED)
        weights = asked.groupBy("place").applyInPandas(_history_weights, _ANSWERS)
        answered = answered.unionByName(cut_lineage(weights))

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        rows, answers = _opened(group)
        block = block_of(rows)
        found, counts = _probabilities(block, model, answers, order)
        single = (counts[0] >> 1)[block.at[0]]
        base = np.log10((single + 1) / (model.tokens + model.types + 1))
        known, plain, full = (np.add.reduceat(v, block.first) for v in ((single > 0).astype(np.int64), base, found[-1]))
        ids = pd.array([r[0] for r in rows], dtype="Int64")
        release_memory()
        return pd.DataFrame(
            {"doc_id": ids, "n_tokens": block.sizes, "n_known": known, "train_tokens": model.tokens, "base_score": plain, "score": full}
        )

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return answered.groupBy("block").applyInPandas(finish, schema)
