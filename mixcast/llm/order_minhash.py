"""Document fingerprints that follow edit distance: Order MinHash.

A text's k-mers (runs of ``K`` bytes) are numbered by occurrence, so that
repeats count. Each of ``SKETCHES`` hash functions selects the ``PICKED``
k-mers with the smallest hashes, puts them back in text order and hashes the
tuple. Two texts agree on a sketch if they share the selected k-mers in the same
order, so moving passages lowers the likeness, unlike with plain MinHash. The
likeness of two texts is the share of sketches on which they agree.

Texts end in ``K`` zero bytes, so empty and short ones have k-mers too; null
counts as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.llm.text import mix, pair, prepare, tidy

K = 8
PICKED = 2
SKETCHES = 32

_FACTORS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def sketches(text: str) -> np.ndarray:
    """The fingerprint as ``SKETCHES`` 16-bit numbers."""
    data = text.encode("utf-8", "replace") + bytes(K)
    grams = np.ndarray((len(data) - K + 1,), dtype="<u8", buffer=data, strides=(1,)).astype(np.uint64)
    order = np.argsort(grams, kind="stable")
    ordered = grams[order]
    places = np.arange(len(grams))
    first = np.maximum.accumulate(np.where(np.diff(ordered, prepend=ordered[0]) != 0, places, 0))
    numbered = np.empty_like(grams)
    numbered[order] = pair(ordered, (places - first).astype(np.uint64))
    picked = np.full((PICKED, SKETCHES), len(grams), dtype=np.int64)
    last = np.uint64(2**64 - 1)
    for j, factor in enumerate(_FACTORS):
        value = numbered * factor
        for i in range(min(PICKED, len(grams))):
            picked[i, j] = at = value.argmin()
            value[at] = last
    picked.sort(axis=0)
    numbered = np.append(numbered, np.uint64(0))
    total = np.zeros(SKETCHES, dtype=np.uint64)
    for row in picked:
        total = pair(total, numbered[row])
    return (total >> np.uint64(48)).astype("<u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal sketches."""
    return float((a == b).mean())


def edited_text(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def _starts(docs: DataFrame, parts: int) -> np.ndarray:
    """First ids of about ``parts`` equally full ranges of ``doc_id``, the smallest id among them."""
    cuts = sorted(set(docs.approxQuantile("key", [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    number = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("key"))) if cuts else F.lit(0)
    found = docs.groupBy(number.alias("range")).agg(F.min("key").alias("first")).collect()
    return np.array(sorted(r["first"] for r in found), dtype=np.int64)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and its edited text, and compare with the next document by ``doc_id``.

    The edited text has its last quarter replaced by the start of the next
    document; after the last document comes the first. Documents are dealt out
    in ranges of ids, and the first of each range also goes to the end of the
    range before, so every task has all it needs and no text moves twice.
    Repeated ids follow each other by text; a null id comes first.
    """
    spark = docs.sparkSession
    prepare(spark)
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    starts = _starts(docs.select(key.alias("key")), 3 * int(spark.conf.get("spark.sql.shuffle.partitions")))

    @F.pandas_udf("array<int>")
    def ranges(keys: pd.Series) -> pd.Series:
        """The range of an id and, for a range's first, also the one before as a negative number."""
        own = np.searchsorted(starts, keys.to_numpy(), "right") - 1
        before = -1 - (own - 1) % len(starts)
        return pd.Series([[o, b] if s else [o] for o, b, s in zip(own, before, starts[own] == keys.to_numpy())])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = []
            for number, guest, doc, text in zip(batch["range"], batch["guest"], batch["doc_id"], batch["text"]):
                if guest and (held is None or held[0] != number):
                    continue
                text = text or ""
                now = sketches(text)
                if held is not None and held[0] == number:
                    _, of, before, print_before = held
                    edited = edited_text(before, text)
                    print_edited = sketches(edited)
                    rows.append(
                        (of, len(before), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                         print_before.tobytes().hex(), print_edited.tobytes().hex(),
                         likeness(print_before, print_edited), likeness(print_before, now))
                    )
                held = None if guest else (number, doc, text, now)
            if rows:
                out = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
                yield out.astype({"doc_id": "Int64"})

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    if not len(starts):
        return spark.createDataFrame([], schema)
    dealt = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.explode(ranges(key)).alias("to"))
    placed = dealt.select(
        "doc_id", "text", (F.col("to") < 0).alias("guest"), F.when(F.col("to") < 0, -1 - F.col("to")).otherwise(F.col("to")).alias("range")
    )
    return placed.repartition("range").sortWithinPartitions("range", "guest", "doc_id", "text").mapInPandas(tidy(compare), schema)
