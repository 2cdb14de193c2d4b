"""Near-duplicate classes by SimHash fingerprints and covering tables.

A text's 64-bit fingerprint has a bit set where more than half of the hashes of
its word shingles have it set. Two fingerprints are linked if they differ in at
most ``radius`` bits.

Links are searched in ``2 ** (radius + 1) - 1`` tables, each of which compares
fingerprints on a part of the bits. The parts come from a linear code: every
bit position has a non-zero vector of ``radius + 1`` binary digits, and a table
keeps the positions whose vector has an odd product with the table's number.
Whatever ``radius`` positions differ, their vectors leave some table's number
orthogonal to all of them, so that table ignores every difference: no pair in
the radius is missed.

Equal fingerprints are compared once, however many texts share them. A bucket
reports only as many links as connect its members. A bucket with more than
``BUCKET`` members is split: of its remaining bits, cut into ``radius + 1``
parts, at least one part agrees for every pair in the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcast.llm.components import connected
from mixcast.llm.text import chunks, nested, prepare, tidy
from mixcast.session import cut_lineage

BITS = 64
SEED = 42

#: Members compared within one bucket; a split never needs more than 12 undecided bits.
BUCKET = 4096


def fingerprints(texts: list[bytes], words: int) -> np.ndarray:
    """Fingerprints of lower-cased UTF-8 texts as unsigned integers."""
    import xxhash

    hashes: list[int] = []
    sizes = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        split = text.split()
        if not split:
            continue
        joined = b" ".join(split)
        ends = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        span = min(words, len(split))
        cuts = map(slice, starts[: len(split) - span + 1].tolist(), ends[span - 1 :].tolist())
        hashes.extend(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(SEED)))
        sizes[i] = len(split) - span + 1
    out = np.zeros(len(texts), dtype=np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        set_in = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        majority = set_in * 2 > sizes[full][:, None]
        out[full] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprint(text: Column, docs: DataFrame, words: int = 3) -> Column:
    """Fingerprint of ``text`` as a signed 64-bit integer, over shingles of ``words`` words.

    A text with fewer words is one shingle; null, empty and blank texts have
    the fingerprint 0.
    """
    prepare(docs.sparkSession)

    @F.pandas_udf("long")
    def of_texts(column: pd.Series) -> pd.Series:
        parts = [fingerprints(part, words).view(np.int64) for part in chunks(column)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0, np.int64))

    return of_texts(text.cast("string"))


def covering_masks(radius: int) -> list[int]:
    """The bits that each table compares."""
    digits = radius + 1
    vector = [i % (2**digits - 1) + 1 for i in range(BITS)]
    return [
        sum(1 << i for i in range(BITS) if (vector[i] & table).bit_count() % 2) for table in range(1, 2**digits)
    ]


def finer_masks(mask: int, radius: int) -> list[int]:
    """``mask`` joined with each of ``radius + 1`` parts of the bits that it ignores."""
    rest = [i for i in range(BITS) if not mask >> i & 1]
    return [mask | sum(1 << i for i in rest[part :: radius + 1]) for part in range(radius + 1)]


def spanning_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the members as all pairs within ``radius`` do."""
    links = []
    rest = members
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= radius
            if near.any():
                found = rest[near]
                links += [(int(at), int(x)) for x in found]
                reached += list(found)
                rest = rest[~near]
    return links


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints (column ``print``) that connect all near ones."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows sorted by bucket; an oversized bucket's members are passed on instead, with its mask."""
        bucket, held, large = None, np.zeros(0, np.int64), False

        def done():
            links = spanning_links(held, radius) if len(held) > 1 and not large else []
            return pd.DataFrame(links, columns=["a", "b"]).assign(mask=None)

        def passed_on(members):
            return pd.DataFrame({"a": members, "b": None, "mask": bucket[0]})

        for batch in batches:
            masks, prints = batch["mask"].to_numpy(), batch["print"].to_numpy()
            keys = prints & masks
            cuts = np.flatnonzero((np.diff(masks) != 0) | (np.diff(keys) != 0)) + 1
            out = []
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if a == b:
                    continue
                now = (masks[a], keys[a])
                if now != bucket:
                    if len(held) > 1 and not large:
                        out.append(done())
                    bucket, held, large = now, prints[a:b], False
                elif not large:
                    held = np.concatenate([held, prints[a:b]])
                else:
                    held = prints[a:b]
                if large or len(held) > BUCKET:
                    large = True
                    out.append(passed_on(held))
                    held = held[:0]
            if out:
                yield pd.concat(out)
        if len(held) > 1 and not large:
            yield done()

    prepare(prints.sparkSession)
    masks = F.array(*(F.lit(_signed(m)) for m in covering_masks(radius)))
    rows = prints.select("print", F.explode(masks).alias("mask"))
    found = None
    while True:
        key = F.col("print").bitwiseAND(F.col("mask"))
        dealt = rows.repartition("mask", key).sortWithinPartitions("mask", key)
        compared = cut_lineage(dealt.mapInPandas(tidy(compare), "a long, b long, mask long"))
        links = compared.where("mask is null").select("a", "b")
        found = links if found is None else found.unionByName(links)
        large = compared.where("mask is not null")
        split = [r["mask"] for r in large.select("mask").distinct().collect()]
        if not split:
            return found.distinct()
        finer = F.create_map(
            *(x for m in split for x in (F.lit(m), F.array(*(F.lit(_signed(f)) for f in finer_masks(m % (1 << 64), radius)))))
        )
        rows = large.select(F.col("a").alias("print"), F.explode(finer[F.col("mask")]).alias("mask")).distinct()


def classes(rows: DataFrame, radius: int = 3) -> DataFrame:
    """Add the class of near copies to rows with ``doc_id`` and ``print``.

    ``root`` is the class's smallest fingerprint and differs between classes.
    ``component_id`` is the smallest id reachable over links; classes share it
    where ids are null or repeat. Rows with a null ``print`` are linked to none:
    their ``root`` is null and they keep their own id. Existing columns of these
    names are replaced.
    """
    firsts = cut_lineage(rows.where("print is not null").groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = connected(near_links(firsts.select("print"), radius))
    rooted = firsts.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    of_print = cut_lineage(rooted.join(smallest, "root").select(F.col("print").alias("of"), "root", "component_id"))
    kept = rows.select(nested(rows, "root", "component_id"), "doc_id", "print")
    return kept.join(of_print, F.col("print") == F.col("of"), "left").select(
        "row.*", "root", F.coalesce("component_id", "doc_id").alias("component_id")
    )
