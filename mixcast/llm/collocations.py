"""Phrases whose words occur together far more often than apart, counted by stripes.

A stripe is a prefix with an associative counter of the words that follow it.
Every task makes stripes of its texts; stripes of one prefix are merged word by
word. Phrases are counted one length after the other, and a phrase is counted
only where both phrases it is made of, without its last and without its first
word, are frequent themselves. The merged counts give all that the score needs:
how often a phrase, its parts and its extensions occur.

Frequent phrases of the length before are recognised by a bit table of bounded
size. Phrases that meet in it by chance are counted in vain, never missed, and
dropped when their real count is known, so that the result doesn't depend on it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcast.llm.text import LOWER, hash_spans, pair, prepare, tidy
from mixcast.session import cut_lineage

#: Bytes between which no phrase may run on.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Text whose stripes are made at once; bounds the memory of a task.
PORTION = 6_000_000
#: Bits for each frequent phrase in the table that recognises them, and the largest table: 32 MB.
TABLE_SHARE = 64
TABLE_BITS = 1 << 28
#: Prefixes with more than one in this many of all words are spread over ``SHARDS`` keys.
COMMON = 1000
SHARDS = 64

STRIPES = "lang string, prefix string, shard int, next string, n array<int>"

_ENDS = np.isin(np.arange(256), list(PIECE_ENDS))
_APART = _ENDS | np.isin(np.arange(256), list(b" \t"))


def _portions(raw: bytes) -> Iterator[bytes]:
    """Cut a text after the last end of a piece in every ``PORTION`` bytes, or the first one beyond."""
    at = 0
    while len(raw) - at > PORTION:
        cut = max(raw.rfind(c, at, at + PORTION) for c in PIECE_ENDS)
        if cut < 0:
            cut = min((i for c in PIECE_ENDS if (i := raw.find(c, at + PORTION)) >= 0), default=len(raw) - 1)
        yield raw[at : cut + 1]
        at = cut + 1
    yield raw[at:]


class Table:
    """A set of hashes as bits; holds all that are put in and a few others by chance."""

    def __init__(self, cells: np.ndarray) -> None:
        self.cells = cells

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes % np.uint64(64 * len(self.cells))
        return (self.cells[place // np.uint64(64)] >> (place % np.uint64(64)) & np.uint64(1)).astype(bool)


class Words:
    """The words of a text, as places in its bytes and as hashes."""

    def __init__(self, raw: bytes) -> None:
        self.data = np.frombuffer(raw + b" ", dtype=np.uint8)
        edges = np.flatnonzero(np.diff(~_APART[self.data], prepend=False))
        self.start, self.end = edges[::2], edges[1::2]
        self.hashes = hash_spans(self.data, self.start, self.end)

    def runs(self, k: int) -> np.ndarray:
        """For every word that k - 1 others follow, whether all are in the same piece."""
        n = max(len(self.start) - k + 1, 0)
        ends = np.concatenate([[0], np.cumsum(_ENDS[self.data], dtype=np.int64)])
        joined = ends[self.start[1:]] == ends[self.end[:-1]]
        return functools.reduce(np.logical_and, (joined[j : j + n] for j in range(k - 1)), np.ones(n, dtype=bool))

    def grams(self, k: int) -> np.ndarray:
        """Hashes of all k words in a row."""
        return functools.reduce(lambda g, j: pair(g[: len(self.start) - j], self.hashes[j:]), range(1, k), self.hashes)

    def phrases(self, at: np.ndarray, k: int) -> pa.StringArray:
        """The k words from each place on, joined by a space."""
        if k == 0:
            return pa.array([""] * len(at), pa.string())
        words, space = at[:, None] + np.arange(k), len(self.data) - 1
        start, end = np.full((len(at), 2 * k - 1), space), np.full((len(at), 2 * k - 1), space + 1)
        start[:, ::2], end[:, ::2] = self.start[words], self.end[words]
        length = (end - start).ravel()
        to = np.concatenate([[0], np.cumsum(length)])
        taken = self.data[np.arange(to[-1]) + np.repeat(start.ravel() - to[:-1], length)]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(to[:: 2 * k - 1].astype(np.int32)), pa.py_buffer(taken))

    def lists(self, at: np.ndarray, heads: np.ndarray) -> pa.StringArray:
        """The words at these places, each followed by a space; a new list begins at each of ``heads``."""
        space = np.full(len(at), len(self.data) - 1)
        start, end = np.stack([self.start[at], space], axis=1).ravel(), np.stack([self.end[at], space + 1], axis=1).ravel()
        to = np.concatenate([[0], np.cumsum(end - start)])
        taken = self.data[np.arange(to[-1]) + np.repeat(start - to[:-1], end - start)]
        return pa.StringArray.from_buffers(len(heads), pa.py_buffer(np.append(to[::2][heads], to[-1]).astype(np.int32)), pa.py_buffer(taken))


def stripes(raw: bytes, lang: str, k: int, table: Table | None, common: np.ndarray) -> pa.RecordBatch:
    """The stripes of all phrases of k words in a text: k - 1 words and the counts of those that follow."""
    words = Words(raw)
    possible = words.runs(k)
    prefix = words.grams(k - 1) if k > 1 else np.zeros(len(words.start) + 1, dtype=np.uint64)
    if table is not None:
        known = table.has(prefix)
        possible &= known[: len(possible)] & known[1 : len(possible) + 1]
    at = np.flatnonzero(possible)
    last = at + k - 1
    _, first, counts = np.unique(pair(prefix[at], words.hashes[last]), return_index=True, return_counts=True)
    at, last = at[first], last[first]
    spread = np.isin(prefix[at], common) if k > 1 else np.ones(len(at), dtype=bool)
    shard = np.where(spread, words.hashes[last] % np.uint64(SHARDS), 0).astype(np.int32)
    order = np.lexsort((shard, prefix[at]))
    at, last, counts, shard = at[order], last[order], counts[order], shard[order]
    new = np.diff(prefix[at], prepend=np.uint64(0)).astype(bool) | np.diff(shard, prepend=-1).astype(bool)
    new[:1] = True
    heads = np.flatnonzero(new)
    offsets = pa.array(np.append(heads, len(at)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [
            pa.array([lang] * len(heads), pa.string()),
            words.phrases(at[heads], k - 1),
            pa.array(shard[heads]),
            words.lists(last, heads),
            pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32))),
        ],
        names=["lang", "prefix", "shard", "next", "n"],
    )


def _count(docs: DataFrame, k: int, least: int, table: Table | None, common: np.ndarray) -> DataFrame:
    """Merge the stripes of all texts: a stored table of ``lang``, ``phrase`` of k words and ``n``, from ``least`` on."""
    sent = docs.sparkSession.sparkContext.broadcast((table, common))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        held: dict[str, list[bytes]] = {}
        size = 0

        def all_held() -> Iterator[pa.RecordBatch]:
            for lang, texts in held.items():
                for raw in _portions(b"\n".join(texts)):
                    yield stripes(raw, lang, k, *known)
            held.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                held.setdefault(lang, []).append(text.translate(LOWER))
                size += len(text)
                if size > PORTION:
                    yield from all_held()
                    size = 0
        yield from all_held()

    made = docs.mapInArrow(tidy(make), STRIPES).repartition("lang", "prefix", "shard")
    entries = made.select("lang", "prefix", "shard", F.explode(F.arrays_zip(F.split(F.rtrim("next"), " ").alias("next"), "n")).alias("entry"))
    merged = entries.groupBy("lang", "prefix", "shard", F.col("entry.next").alias("next")).agg(F.sum("entry.n").alias("n"))
    phrase = F.col("next") if k == 1 else F.concat_ws(" ", "prefix", "next")
    counted = cut_lineage(merged.where(F.col("n") >= least).select("lang", phrase.alias("phrase"), "n"))
    sent.destroy()
    return counted


def _known(frequent: DataFrame, k: int, total: int) -> tuple[Table, np.ndarray]:
    """The table of frequent phrases of k words, and the hashes of the most common ones.

    Both are bounded: the table by ``TABLE_BITS``, beyond which it only knows
    less, and fewer than ``COMMON`` phrases can each start at one in ``COMMON`` words.
    """
    size = 1 << int(np.clip(frequent.count() * TABLE_SHARE, 1 << 12, TABLE_BITS)).bit_length() - 1

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words("\n".join(batch["phrase"].to_pylist()).encode())
            hashes = words.grams(k)[::k]
            place = hashes % np.uint64(size)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(place.astype(np.int64)), batch["n"]], names=["hash", "place", "n"])

    hashed = frequent.select("phrase", "n").mapInArrow(places, "hash long, place long, n long")
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    filled = hashed.groupBy(F.expr("place div 64").alias("cell")).agg(F.bit_or(bit).alias("bits")).toPandas()
    cells = np.zeros(size // 64, dtype=np.int64)
    cells[filled["cell"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)
    common = hashed.where(F.col("n") * COMMON > total).select("hash").toPandas()["hash"].to_numpy(np.int64)
    return Table(cells.view(np.uint64)), common.view(np.uint64)


def mine(docs: DataFrame, longest: int, least: int, subsumed: int, top: int) -> DataFrame:
    """The strongest phrases of every language.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty); other
    columns are ignored and repeated rows count each time. A-Z are lower-cased;
    words are separated by spaces and tabs, and no phrase runs over one of
    ``PIECE_ENDS``. Candidates have 2 to ``longest`` words and occur ``least``
    times or more. A candidate (``a`` times) is cut into a first part (``l``
    times) and the rest (``r`` times) where 2,000,000 * a / (l + r), rounded
    down, is lowest; that is its score. It is dropped if a longer candidate
    around it occurs at least ``subsumed`` percent as often.

    Texts of any length are read whole. Empty tables and languages without
    candidates give no rows. Words are told apart by 64-bit hashes within a few
    megabytes of text and by their letters beyond.

    Returns the first ``top`` phrases per language: ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language), ``score``.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    words = _count(texts, 1, 1, None, np.zeros(0, dtype=np.uint64))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    levels = [words.where(F.col("n") >= least)]
    for k in range(2, longest + 1):
        levels.append(_count(texts, k, least, *_known(levels[-1], k - 1, total)))
    frequent = functools.reduce(DataFrame.unionByName, (f.withColumn("words", F.lit(k)) for k, f in enumerate(levels, start=1)))
    return _strongest(frequent, totals, subsumed, top)


def _joined(first: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def _strongest(frequent: DataFrame, totals: DataFrame, subsumed: int, top: int) -> DataFrame:
    """Score, drop and rank the frequent phrases."""
    candidates = frequent.where("words > 1")
    salt = F.pmod(F.xxhash64("phrase"), F.lit(16)).cast("int")
    cuts = candidates.select("lang", "phrase", "words", F.col("n").alias("a"), salt.alias("salt"), F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.withColumn("first", _joined(1, F.col("cut"))).withColumn("rest", _joined(F.col("cut") + 1, F.col("words")))
    # Many phrases start or end with the same word: its count is sent to 16 places.
    parts = frequent.select("lang", "phrase", "n", F.explode(F.sequence(F.lit(0), F.lit(15))).alias("salt"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", "salt", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", "salt", part])
    score = F.expr("cast(2000000BD * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r) as long)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))

    longer = candidates.where("words > 2")
    inner = [longer.select("lang", _joined(at, F.col("words") - 1).alias("phrase"), "n") for at in (1, 2)]
    around = inner[0].unionByName(inner[1]).groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.expr(f"100BD * coalesce(around, 0) < {subsumed}BD * a"))

    order = [F.desc("weakest.score"), F.desc("a"), F.asc("phrase")]
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(256))], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
