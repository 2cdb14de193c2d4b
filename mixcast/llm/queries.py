"""The corpus queries: each applies one operator to its table in a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcast.llm import collocations, exact_topk, hard_negatives, katz, labelled_pages, license_scan, main_text, mixing, order_minhash, packing, secret_scan, simhash, site_names, toxicity, url_filter
from mixcast.session import cut_lineage
from mixcast.sources.tables import read_table


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids, by checksum, is never learned from."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    known = labels.where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    weights = toxicity.fit(toxicity.labelled_texts(docs, known))
    scored = docs.select("doc_id", toxicity.score(F.col("text"), weights).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts per pattern, a digest of their places, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    ratios = secret_scan.fit(secret_scan.training_strings(docs))
    found = docs.select("doc_id", secret_scan.scan(F.col("text"), docs, ratios).alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    marked = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(listed(marked), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cut = cut_lineage(packing.pieces(read_table(spark, tables_dir, "documents"), tokenizer, 1024))
    return packing.pack(cut, 1024)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the class of near copies that it belongs to."""
    docs = read_table(spark, tables_dir, "documents")
    prints = cut_lineage(docs.select("doc_id", simhash.fingerprint(F.col("text"), docs, words=3).alias("print")))
    return simhash.classes(prints, radius=3).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    docs = read_table(spark, tables_dir, "documents")
    sized = cut_lineage(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixing.mix(sized, [3, 1, 2], share=1.5, most=2.0).select("doc_id", "size", "source_size", "target", "taken")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document: fixed phrases with their places, and the labels of all rules."""
    found = license_scan.scan(read_table(spark, tables_dir, "documents"))
    base = F.transform("phrases", lambda p: p["label"])
    other = F.transform("found", lambda d: d["label"])
    certainty = F.array_max(F.concat(F.transform("found", lambda d: d["certainty"]), F.transform("phrases", lambda p: F.lit(0.6))))

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.get("phrases", F.lit(0))["word"].cast("long").alias("first_word"),
        F.get("phrases", F.size("phrases") - 1)["word"].cast("long").alias("last_word"),
        listed(base).alias("base_labels"), listed(F.concat(base, other)).alias("labels"),
        F.coalesce(certainty, F.lit(0.0)).alias("score"),
    )


def order_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit-sensitive fingerprints of every document and of its edited text, compared with each other and the next."""
    return order_minhash.compare_with_next(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others, in whole numbers."""
    table = read_table(spark, tables_dir, "embeddings")
    vectors = table.select("vec_id", exact_topk.scaled(F.col("embedding"), 1024).alias("vector"))
    return exact_topk.top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by their addresses."""
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    return url_filter.judge(read_table(spark, tables_dir, "pages"), rules, site_names.labelled_names(spark))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model that never saw a seventh of the ids, by checksum."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = katz.score(docs, ~held_out, order=2)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    tree = main_text.fit(labelled_pages.labelled_pages(spark))
    found = pages.select("page_id", "url", main_text.extract(F.col("html"), pages, tree).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def training_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; a seventh of the labels is moved on by one to blur the classes."""
    table = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table.select("vec_id", label.alias("label"), exact_topk.scaled(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.mine(vectors, vectors.where("vec_id % 100 = 0"), positives=5, negatives=10, window=(30, 90))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in every language."""
    return collocations.mine(read_table(spark, tables_dir, "documents"), longest=4, least=30, subsumed=80, top=2000)
