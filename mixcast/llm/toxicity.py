"""Toxicity scores from a sparse linear model over hashed word n-grams.

A logistic regression is fitted with FTRL-proximal: every coordinate has its
own learning rate, and an L1 term keeps coordinates at exactly zero until the
evidence for them is strong. Of ``2 ** bits`` hashed features only the few that
matter keep a weight, so the model is a small table that every task can hold.
Features are single words, pairs of neighbours, and pairs with one word between
them; a text counts each feature once, however often it occurs.

Null and empty texts have no features and get the model's base rate as score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcast.llm.sampling import bounded_sample
from mixcast.llm.text import chunks, mix, pair, prepare, separators, tidy, word_hashes


@dataclass(frozen=True)
class Settings:
    """Learning settings; ``sample`` bounds the labelled texts that are fitted."""

    bits: int = 20
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0
    epochs: int = 3
    sample: int = 20_000


def features(texts: list[bytes], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, repeats included, and the text each belongs to."""
    words, counts = word_hashes(texts, separators("word"))
    owner = np.repeat(np.arange(len(texts)), counts)
    shift = np.uint64(64 - bits)
    kinds, owners = [words], [owner]
    for gap, salt in ((1, 0x51), (2, 0x52)):
        both = pair(words[:-gap] + np.uint64(salt), words[gap:])
        same = owner[:-gap] == owner[gap:]
        kinds.append(both[same])
        owners.append(owner[gap:][same])
    return (mix(np.concatenate(kinds)) >> shift).astype(np.int64), np.concatenate(owners)


def distinct_per_text(feature: np.ndarray, owner: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each (text, feature) once, ordered by text."""
    both = np.unique((owner.astype(np.int64) << bits) | feature)
    return both & ((1 << bits) - 1), both >> bits


def ftrl(examples: list[np.ndarray], labels: list[int], s: Settings) -> np.ndarray:
    """Weights of all features after ``epochs`` passes; the last entry is the intercept, which L1 leaves alone."""
    size = (1 << s.bits) + 1
    z, n = np.zeros(size), np.zeros(size)
    l1 = np.full(size, s.l1)
    l1[-1] = 0.0

    def weight(i):
        excess = np.maximum(np.abs(z[i]) - l1[i], 0.0)
        return -np.sign(z[i]) * excess / ((s.beta + np.sqrt(n[i])) / s.alpha + s.l2)

    for _ in range(s.epochs):
        for feature, label in zip(examples, labels):
            index = np.append(feature, size - 1)
            w = weight(index)
            g = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            rate = (np.sqrt(n[index] + g * g) - np.sqrt(n[index])) / s.alpha
            z[index] += g - rate * w
            n[index] += g * g
    return weight(np.arange(size))


def fit(texts: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Fit on rows ``text`` (string) and ``label`` (0 or 1); rows with a null label are left out.

    Features are extracted where the texts lie. The bounded sample's feature
    numbers then meet in one task, in an order that does not depend on how the
    input was partitioned. Returns the non-zero weights (``feature``,
    ``weight``); an empty sample gives no rows.
    """
    bits = settings.bits

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for part in chunks(batch["text"]):
                feature, owner = distinct_per_text(*features(part, bits), bits)
                ends = np.searchsorted(owner, np.arange(len(part) + 1))
                rows = [feature[a:b].astype("<i4").tobytes() for a, b in zip(ends, ends[1:])]
                yield pd.DataFrame({"label": batch["label"].to_numpy()[at : at + len(part)], "features": rows})
                at += len(part)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labels, sizes, parts = [], [], []
        for batch in batches:
            labels += batch["label"].tolist()
            sizes += [len(f) // 4 for f in batch["features"]]
            parts.append(np.frombuffer(b"".join(batch["features"]), "<i4"))
        if labels:
            w = ftrl(np.split(np.concatenate(parts), np.cumsum(sizes)[:-1]), labels, settings)
            kept = np.flatnonzero(w)
            yield pd.DataFrame({"feature": kept, "weight": w[kept]})

    prepare(texts.sparkSession)
    rows = texts.where("label is not null").select("text", F.col("label").cast("int").alias("label"))
    extracted = rows.mapInPandas(tidy(extract), "label int, features binary")
    ordered = extracted.repartition(1).sortWithinPartitions(F.xxhash64("features"), "features", "label")
    return ordered.mapInPandas(tidy(learn), "feature long, weight double")


def score(text: Column, weights: DataFrame, bits: int = Settings.bits) -> Column:
    """Toxicity of ``text``, 0 to 1, higher: more likely toxic.

    ``weights`` holds at most ``2 ** bits + 1`` rows, which is what makes it
    safe to send to every task.
    """
    spark = weights.sparkSession
    prepare(spark)
    table = weights.toPandas()
    model = spark.sparkContext.broadcast((table["feature"].to_numpy(np.int64), table["weight"].to_numpy(float)))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros((1 << bits) + 1)
        dense[model.value[0]] = model.value[1]
        for texts in batches:
            parts = []
            for part in chunks(texts):
                feature, owner = features(part, bits)
                hit = np.flatnonzero(dense[feature])
                feature, owner = distinct_per_text(feature[hit], owner[hit], bits)
                total = np.bincount(owner, weights=dense[feature], minlength=len(part)) + dense[-1]
                parts.append(1.0 / (1.0 + np.exp(-np.clip(total, -35, 35))))
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return scored(text.cast("string"))


def labelled_texts(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Texts of ``docs`` joined to a bounded sample of ``labels`` (``doc_id``, ``label``)."""
    known = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = known.join(bounded_sample(known, "doc_id", settings.sample), "doc_id")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
