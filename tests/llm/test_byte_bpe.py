"""Byte-level BPE against the tiktoken library, and exact round trips."""

from __future__ import annotations

import hashlib
import os

import pytest

from strandline.llm import byte_bpe

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def library():
    import tiktoken

    pieces = byte_bpe.read_vocabulary(byte_bpe.rank_file())
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={})


def test_odd_texts_match_the_library(odd_documents, library):
    got = byte_bpe.encode_and_decode(odd_documents, byte_bpe.rank_file()).collect()
    want = [(r.doc_id, library.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in odd_documents.collect()]
    assert sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in got) == sorted((str(i), ids, data) for i, ids, data in want)


def test_no_documents(no_documents):
    assert byte_bpe.encode_and_decode(no_documents, byte_bpe.rank_file()).count() == 0


def test_digests_of_all_documents(spark, sf001, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = byte_bpe.token_digests(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_full_memory_of_pre_tokens_changes_nothing(monkeypatch, library):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 3)
    pieces = byte_bpe.read_vocabulary(byte_bpe.rank_file())
    codec = byte_bpe.Codec(pieces, byte_bpe.sentencepiece_model(pieces))
    for text in ["some longer words here", "other unusualest wordings", "some longer words here"]:
        assert codec.encode(text) == library.encode_ordinary(text)


def test_vocabulary_without_every_byte_is_refused():
    with pytest.raises(ValueError, match="single bytes"):
        byte_bpe.sentencepiece_model([b"a", b"b", b"ab"])
