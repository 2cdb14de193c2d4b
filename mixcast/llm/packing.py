"""Pack tokenised documents into sequences of a fixed length with little padding.

Documents longer than a sequence are cut into full sequences and a rest. Only
the histogram of the remaining lengths is packed: going from the longest length
to the shortest, each is placed on the packs that are filled least, and packs
that hold the same lengths are one pattern with a count. Pieces are then
numbered within their length, and a piece's number says which pack of which
pattern it belongs to.

The histogram has at most one entry per length, however many documents there
are, so packing it takes the same time for any corpus.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixcast.llm.text import nested, prepare, tidy
from mixcast.session import cut_lineage

#: Pieces of equal length that are numbered in one go.
NUMBERED = 500_000

# White space before something else always begins a new token of its own, so
# texts may be encoded piece by piece between these places.
_BREAK = re.compile(r"(?= \S)")
# Pieces of common letters and signs, which both encoders are known to split alike.
_PLAIN = re.compile(r" [\x21-\x7E\u00A1-\u024F]+")
_CACHED = 250_000

# How byte-level vocabularies split texts before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Encodes texts with a byte-level tokenizer, remembering the ids of frequent words.

    ``path`` names the tokenizer file. If a file with the same name and the
    ending ``.tiktoken`` lies beside it, it holds the same vocabulary as ranks,
    and new words are encoded with that, many at a time, which gives the same
    ids in a tenth of the time.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.known: dict[str, bytes] = {}
        self.ranked = None
        ranks = os.path.splitext(path)[0] + ".tiktoken"
        if os.path.exists(ranks):
            import tiktoken

            with open(ranks, "rb") as file:
                words = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, file)}
            self.ranked = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=words, special_tokens={})
            self.bytes_of = np.zeros(max(words.values()) + 1, dtype=np.int64)
            self.bytes_of[list(words.values())] = list(map(len, words))

    def _learn(self, new: list[str]) -> None:
        plain = [w for w in new if _PLAIN.fullmatch(w)] if self.ranked else []
        for i in range(0, len(plain), 20_000):
            part = plain[i : i + 20_000]
            ids = np.array(self.ranked.encode_ordinary("".join(part)), dtype="<u4")
            ends = np.searchsorted(np.cumsum(self.bytes_of[ids]), np.cumsum([len(w.encode()) for w in part])) + 1
            raw, at = ids.tobytes(), 0
            for word, end in zip(part, (4 * ends).tolist()):
                self.known[word] = raw[at:end]
                at = end
        rest = [w for w in new if w not in self.known]
        for word, coded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = np.array(coded.ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [[] if self.added.search(text) else _BREAK.split(text) for text in texts]
        if len(self.known) > _CACHED:
            self.known.clear()
        self._learn(list(set().union(*split).difference(self.known)))
        return [
            b"".join(map(self.known.__getitem__, words)) if words else self._whole(text) for words, text in zip(split, texts)
        ]

    def _whole(self, text: str) -> bytes:
        """Ids of a text that may hold one of the tokenizer's added tokens, such as an end mark."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def pieces(docs: DataFrame, tokenizer: str, length: int, end: int = 0) -> DataFrame:
    """Cut each document's ids, with ``end`` appended, into pieces of at most ``length``.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``.
    A null or empty text still has its end id. ``tokenizer`` is the path of a
    tokenizer file that every executor can read.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = Encoder(tokenizer).encode
        last = np.array([end], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                rows = []
                for doc, ids in zip(part["doc_id"], encode([t or "" for t in part["text"]])):
                    ids += last
                    total = len(ids) // 4
                    for start in range(0, total, length):
                        own = ids[4 * start : 4 * (start + length)]
                        rows.append((doc, start, len(own) // 4, zlib.crc32(own), total))
                out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
                yield out.astype({"doc_id": "Int64"})

    prepare(docs.sparkSession)
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(tidy(cut), schema)


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths in a pack, how many such packs) that hold ``counts[length]`` pieces of each length."""
    packs: list[tuple[int, tuple[int, ...], int]] = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if packs and packs[0][0] + length <= capacity:
                used, held, n = heapq.heappop(packs)
                if n > left:
                    heapq.heappush(packs, (used, held, n - left))
            else:
                used, held, n = 0, (), left
            placed = min(n, left)
            heapq.heappush(packs, (used + length, (*held, length), placed))
            left -= placed
    return [(held, n) for _, held, n in sorted(packs)]


def slots(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first number, first sequence, offset), sorted: where runs of equal pieces go."""
    rows, number, sequence = [], {}, 0
    for held, n in patterns:
        offset = 0
        for length in held:
            rows.append((length, number.get(length, 0), sequence, offset))
            number[length] = number.get(length, 0) + n
            offset += length
        sequence += n
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack(cut: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    Every piece goes to exactly one sequence, without gaps between pieces.
    ``cut`` is read several times and should be a stored table.
    """
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    table = cut.sparkSession.sparkContext.broadcast(slots(pack_histogram(counts, capacity)))

    parts = max(counts.values(), default=0) // NUMBERED + 1
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts))
    parted = cut.select(nested(cut, "sequence_id", "offset"), "doc_id", "start", "length", part.alias("part"))
    sizes = parted.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    firsts = cut_lineage(sizes.select("length", "part", before.alias("before")))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start"))
    numbered = parted.withColumn("number", within - 1).join(firsts, ["length", "part"])

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        t = table.value
        at = np.searchsorted(t[:, 0] * (1 << 44) + t[:, 1], length.to_numpy() * (1 << 44) + number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": t[at, 2] + number.to_numpy() - t[at, 1], "offset": t[at, 3]})

    prepare(cut.sparkSession)
    placed = numbered.withColumn("at", place("length", F.col("number") + F.col("before")))
    return placed.select("row.*", "at.sequence_id", "at.offset")
