"""Vectorised splitting and hashing of the words of many texts at once.

A batch of texts becomes one byte array; word boundaries and 64-bit word hashes
are then found with a few NumPy passes over it, without a Python step per word.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcast.session import ship_package

#: ASCII white space: space and the control characters 9 to 13.
WHITESPACE = bytes([9, 10, 11, 12, 13, 32])

#: Upper-case ASCII letters to lower case, every other byte unchanged.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# Bytes hashed in one pass; bounds the memory of the prefix sums.
CHUNK_BYTES = 1_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of the ordered pairs (a, b)."""
    return mix(a * np.uint64(0x9FB21C651E98DF25) + b)


#: A fixed random value for every byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def separators(keep: str) -> np.ndarray:
    """Which bytes separate words: ``space`` (white space) or ``word`` (all ASCII but letters and digits)."""
    table = np.zeros(256, dtype=bool)
    if keep == "space":
        table[list(WHITESPACE)] = True
    else:
        table[:128] = [not chr(b).isalnum() for b in range(128)]
    return table


class _Powers:
    """Powers of the hash multiplier and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            inverse = pow(_MULTIPLIER, -1, 1 << 64)
            steps = [np.full(size, f & _MASK, dtype=np.uint64) for f in (_MULTIPLIER, inverse)]
            for s in steps:
                s[0] = 1
            self.up, self.down = (np.cumprod(s, dtype=np.uint64) for s in steps)
        return self.up, self.down


_POWERS = _Powers()


def chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts as lower-cased UTF-8 (null: empty), in lists of about ``CHUNK_BYTES``."""
    held: list[bytes] = []
    size = 0
    for t in texts:
        raw = (t or "").encode("utf-8", "replace").translate(LOWER)
        if held and size + len(raw) > CHUNK_BYTES:
            yield held
            held, size = [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield held


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings between ``start`` and ``end``."""
    up, down = _POWERS(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def word_hashes(texts: list[bytes], separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and how many words each text has."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(~separator[data], prepend=False))
    start, end = edges[::2], edges[1::2]
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(start, ends), prepend=0)
    return hash_spans(data, start, end), counts


def nested(rows: DataFrame, *drop: str) -> Column:
    """All columns of ``rows`` but ``drop`` as one column ``row``, safe from clashes with names used on the way."""
    return F.struct(*(rows[f"`{c}`"] for c in rows.columns if c not in drop)).alias("row")


def prepare(spark: SparkSession) -> None:
    """Get a session ready for Python steps over texts, which are long: few of them per Arrow batch."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def release_memory() -> None:
    """Give freed memory back to the system, as Python workers stay alive between tasks."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(step: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Run a step over a partition and release its memory at the end."""

    @functools.wraps(step)
    def run(*args):
        try:
            yield from step(*args)
        finally:
            release_memory()

    return run
