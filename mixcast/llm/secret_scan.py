"""Find credentials in texts: by what surrounds them, by their form, and by how random they look.

Three patterns find assignments to names such as ``password``, access keys with
a known prefix, and long hexadecimal strings. Secrets without such marks are
found by two first-order Markov models over characters, one of random strings
and one of ordinary identifiers: of a long unbroken string, those parts are
reported that random strings explain better, by the log-likelihood ratio.

Null texts count as empty and have no spans.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcast.llm.sampling import bounded_sample
from mixcast.llm.text import prepare, tidy

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# Part of every name that ASSIGN looks for.
ASSIGN_HINTS = ("passw", "secret", "token", "api")

KINDS = ("assign", "access", "hex", "random")

#: Unbroken strings long enough to judge.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# What still belongs to a key beside a place in it: the rest of the word, and joined pieces too short to judge.
BESIDE = re.compile(r"[A-Za-z0-9]*(?:[+/_-][A-Za-z0-9]{0,3}(?![A-Za-z0-9]))*")
#: Log-likelihood ratio, in nats, from which a part of a string counts as random.
THRESHOLD = 12.0
#: Documents from which training strings are taken.
SAMPLE = 5_000

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_CODE = np.zeros(128, dtype=np.int64)
_CODE[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
# Pairs of two letters or digits. The other characters join words as well as parts of keys, so they speak for neither.
_INNER = np.outer(*[[c.isalnum() for c in ALPHABET]] * 2).ravel()


def transitions(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all neighbouring character pairs of the strings, and the string each belongs to."""
    codes = _CODE[np.frombuffer("".join(strings).encode("ascii"), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(strings)), [len(s) for s in strings])
    same = owner[1:] == owner[:-1]
    return (codes[:-1] * len(ALPHABET) + codes[1:])[same], owner[1:][same]


def training_strings(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Labelled strings (``string``, ``random``) from a bounded sample of documents.

    Ordinary identifiers are the words and numbers of the texts outside the
    spans that the patterns find; random strings are digests of those in the
    encodings in which keys are usually written.
    """

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"].dropna():
                for start, _, end in marked_spans(text):
                    text = text[:start] + " " * (end - start) + text[end:]
                plain = sorted(set(re.findall(r"[A-Za-z0-9]+(?:[_-][A-Za-z0-9]+)*", text)))
                digests = [hashlib.sha256(s.encode()).digest() for s in plain]
                coded = [
                    (d.hex(), base64.b64encode(d).decode(), base64.b32encode(d).decode(), base64.urlsafe_b64encode(d).decode())[i % 4][:40]
                    for i, d in enumerate(digests)
                ]
                if plain:
                    yield pd.DataFrame({"string": plain + coded, "random": [0] * len(plain) + [1] * len(coded)})

    prepare(docs.sparkSession)
    chosen = bounded_sample(docs.where("doc_id is not null"), "doc_id", sample)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInPandas(tidy(label), "string string, random int")


def fit(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every character pair, from labelled strings.

    Pairs are counted where the strings lie; at most two counts per pair of the
    alphabet reach the driver. Every pair starts from a count of one half, so
    an unseen pair, or no sample at all, still gives a finite ratio.
    """
    n = len(ALPHABET)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, n * n), dtype=np.int64)
        for batch in batches:
            for label in (0, 1):
                strings = [re.sub(r"[^A-Za-z0-9+/_=-]", "", s) for s in batch["string"][batch["random"] == label].dropna()]
                if strings:
                    total[label] += np.bincount(transitions(strings)[0], minlength=n * n)
        label, both = np.nonzero(total)
        yield pd.DataFrame({"random": label, "both": both, "n": total[label, both]})

    prepare(samples.sparkSession)
    rows = samples.mapInPandas(tidy(count), "random int, both int, n long").groupBy("random", "both").agg(F.sum("n").alias("n"))
    counts = np.full((2, n * n), 0.5)
    for r in rows.collect():
        counts[r["random"], r["both"]] += r["n"]
    counts = counts.reshape(2, n, n)
    chance = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (chance[1] - chance[0]).ravel()


def marked_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind number, end) that the three patterns find, in order."""
    found = []
    low = text.encode("utf-8", "replace").lower()
    if any(h.encode() in low for h in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def stretches(steps: list[float], threshold: float) -> list[tuple[int, int]]:
    """Disjoint stretches (start, end) of ``steps`` whose sums exceed ``threshold`` each by the most in total."""
    found, total, least, at = [], 0.0, 0.0, 0
    most = end = None
    for i, step in enumerate(steps, 1):
        total += step
        if most is None:
            if total <= least:
                least, at = total, i
            elif total - least >= threshold:
                most, end = total, i
        elif total > most:
            most, end = total, i
        elif most - total >= threshold:
            found.append((at, end))
            most, least, at = None, total, i
    return found if most is None else [*found, (at, end)]


def random_spans(texts: list[str], ratios: np.ndarray, threshold: float) -> list[list[tuple[int, int, int]]]:
    """Per text, the parts of unbroken strings that random strings explain better than identifiers do.

    A part is the stretch with the highest sum of ratios, so ordinary words
    that are joined to a key don't count against it. It is widened to whole
    words, as a key's first and last characters can look ordinary by chance.
    """
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    found = [(i, m.start(), m.group()) for i, t in enumerate(texts) for m in CANDIDATE.finditer(t)]
    if found:
        both, owner = transitions([f[2] for f in found])
        steps = np.where(_INNER[both], ratios[both], 0.0)
        cuts = np.searchsorted(owner, np.arange(len(found) + 1))
        # No stretch sums to more than all positive steps do.
        gain = np.bincount(owner, weights=np.maximum(steps, 0), minlength=len(found))
        for k in np.flatnonzero(gain >= threshold):
            i, offset, run = found[k]
            last = 0
            for a, b in stretches(steps[cuts[k] : cuts[k + 1]].tolist(), threshold):
                if b < last:
                    continue
                start = max(last, a - BESIDE.match(run[last:a][::-1]).end())
                last = BESIDE.match(run, b + 1).end()
                while run[last : last + 1] == "=":  # padding
                    last += 1
                out[i].append((offset + start, 3, offset + last))
    return out


def outside(span: tuple[int, int, int], marked: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The parts of ``span`` that lie in none of the ``marked`` spans, which are in order."""
    start, kind, end = span
    parts = []
    for a, _, b in marked:
        if a < end and start < b:
            if start < a:
                parts.append((start, kind, a))
            start = b
    return [*parts, (start, kind, end)] if start < end else parts


def find(texts: list[str], ratios: np.ndarray, threshold: float = THRESHOLD) -> list[list[tuple[int, int, int]]]:
    """Spans (start, kind number, end) in each text, in order.

    Of strings that only look random, the parts outside the spans that a
    pattern found are reported.
    """
    found = []
    for text, extra in zip(texts, random_spans(texts, ratios, threshold)):
        marked = marked_spans(text)
        found.append(sorted(marked + [part for e in extra for part in outside(e, marked)]))
    return found


def scan(text: Column, docs: DataFrame, ratios: np.ndarray) -> Column:
    """Spans of ``text`` as an array of (kind, start, end); code points, the end exclusive."""
    prepare(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(column: pd.Series) -> pd.Series:
        rows = find([t or "" for t in column], model.value)
        return pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in r] for r in rows], dtype=object)

    return spans(text.cast("string"))


def redact(text: Column, docs: DataFrame, ratios: np.ndarray, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``, overlapping spans as one; null stays null."""
    prepare(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf("string")
    def redacted(column: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(column, find([t or "" for t in column], model.value)):
            kept, at = [], 0
            for start, _, end in spans:
                if start >= at:
                    kept += [text[at:start], mark]
                at = max(at, end)
            out.append("".join(kept) + text[at:] if spans else text)
        return pd.Series(out, dtype=object)

    return redacted(text.cast("string"))
