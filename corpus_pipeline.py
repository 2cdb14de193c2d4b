"""Prepare a document table for training: filter, deduplicate, clean, mix and pack.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that
the next one gets; the last returns packed sequences. ``run`` stores every
stage's result before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcast.llm import mixing, packing, secret_scan, simhash, toxicity
from mixcast.session import cut_lineage
from mixcast.sources.tables import read_table

#: Toxicity score from which a document is left out.
TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out toxic documents."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    weights = toxicity.fit(toxicity.labelled_texts(docs, labels))
    return docs.where(toxicity.score(F.col("text"), weights) < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of every class of near copies."""
    stored = cut_lineage(
        docs.select(F.struct(*docs.columns).alias("doc"), simhash.fingerprint(F.col("text"), docs, words=3).alias("print"))
    )
    classed = simhash.classes(stored.select("doc.doc_id", "print"), radius=3)
    first = classed.groupBy("root").agg(F.min(F.struct("doc_id", "print")).alias("first"))
    kept = first.select(F.col("first.doc_id").alias("id"), F.col("first.print").alias("of"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.col("print") == F.col("of"))
    return stored.join(kept, same).dropDuplicates(["id", "of"]).select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    ratios = secret_scan.fit(secret_scan.training_strings(docs))
    return docs.withColumn("text", secret_scan.redact(F.col("text"), docs, ratios))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that the sources get their shares of the words."""
    size = mixing.word_count(F.col("text"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", size.alias("size"))
    mixed = mixing.mix(rows, [3, 1, 2], share=1.5, most=2.0)
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return mixed.where(times > 0).select("doc", F.explode(F.sequence(F.lit(1), times))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens; one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(cut_lineage(packing.pieces(docs, tokenizer, 1024)), 1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
