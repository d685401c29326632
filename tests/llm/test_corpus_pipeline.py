"""The corpus stages one after another."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages(spark, sf001):
    source = spark.read.parquet(f"{sf001}/documents.parquet")
    documents, counts = source, [source.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, sf001).checkpoint()
        assert documents.columns == source.columns
        counts.append(documents.count())
    assert counts == sorted(counts, reverse=True)
    assert counts[0] == counts[1] == counts[2] > counts[3] > counts[4] > 0.7 * counts[0]
    texts = {r.doc_id: (r.text or "").encode() for r in documents.collect()}
    tokens = {r.doc_id: bytes(r.decoded) for r in corpus_pipeline.run(spark, sf001).collect()}
    assert tokens == texts
