"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline


def test_near_copies_with_null_and_repeated_ids(spark):
    """One document of every class stays, whatever the ids are."""
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in ("red", "green", "blue", "grey", "pink")]
    ids = [None, None, 7, 7, 8]
    rows = [(i, t) for i, t in zip(ids, texts)] + [(None, texts[0]), (7, texts[2]), (9, texts[4]), (None, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)
