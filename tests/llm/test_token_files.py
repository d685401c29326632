"""Token files against the tokenizers library, and packed sequences against plain ones."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strandline.llm import token_files
from strandline.session import scratch_path

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_files.tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**40), max_size=700), st.integers(0, 30))
def test_packed_sequence(steps, shift):
    values = np.cumsum(np.array(steps, np.int64) >> shift)
    packed = token_files.EliasFano(token_files.EliasFano.pack(values))
    assert packed.values().tolist() == values.tolist()
    assert [packed[i] for i in range(0, len(values), 7)] == values[::7].tolist()


def test_packed_sequence_is_small():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    assert len(token_files.EliasFano.pack(ends)) * 8 < 100_000 * (np.log2(1000) + 2.5)


@needs_tokenizer
def test_odd_rows(spark, odd_documents, no_documents, library):
    """Null and repeated ids and texts, and documents over several files."""
    path = scratch_path(spark, "test")
    token_files.write_token_files(odd_documents, path, token_files.tokenizer_file(), file_bytes=4000)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    want = sorted(((r.doc_id, library(r.text)) for r in odd_documents.collect()), key=lambda x: (x[0] is not None, x[0] or 0))
    assert [r.id for r in rows] == [i for i, _ in want]
    assert sorted((str(r.id), r.tokens) for r in rows) == sorted((str(i), ids) for i, ids in want)
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.tokens) for r in rows)])[:-1].tolist()
    assert spark.read.parquet(f"{path}/index").count() > 1

    path = scratch_path(spark, "test")
    token_files.write_token_files(no_documents, path, token_files.tokenizer_file())
    assert token_files.read_token_files(spark, path).count() == 0


@needs_tokenizer
def test_one_document_by_its_place(spark, library):
    texts = ["first text", "", "Third, with <|endoftext|> in it", "x y é 'S it's"] * 100
    path = scratch_path(spark, "test")
    token_files.write_token_files(spark.createDataFrame(list(enumerate(texts, -7)), "doc_id long, text string"), path, token_files.tokenizer_file())
    held = token_files.TokenFile.open(f"{path}/{spark.read.parquet(f'{path}/index').first().file}")
    assert held.document_ids() == list(range(-7, 393))
    assert all(held.document(i).tolist() == library(texts[i]) for i in range(0, 400, 3))


@needs_tokenizer
def test_all_documents(spark, sf001, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = {r.doc_id: r for r in token_files.stored_documents(spark, sf001).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = np.array(library(texts[doc_id]), "<u4")
        assert rows[doc_id][1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@needs_tokenizer
def test_full_memory_of_words_changes_nothing(monkeypatch, library):
    monkeypatch.setattr(token_files, "REMEMBERED", 3)
    encoder = token_files.Encoder(token_files.tokenizer_file(), 2)
    for text in ["some longer words here", "other unusualest wordings", "some longer words here"]:
        assert np.frombuffer(encoder.encode([text])[0], "<u2").tolist() == library(text)[:-1]


@needs_tokenizer
def test_words_in_use_are_encoded_once(monkeypatch):
    """Also when the memory of words is full."""
    monkeypatch.setattr(token_files, "REMEMBERED", 3)
    encoder, asked = token_files.Encoder(token_files.tokenizer_file(), 2), []
    learn = encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda words: asked.extend(words) or learn(words))
    encoder.encode(["one two three"])
    encoder.encode(["three two one four"])
    assert sorted(asked) == [b"four", b"one", b"three", b"two"]


@needs_tokenizer
def test_words_of_all_kinds(library):
    """Pairs and triples of characters that touch: letters, digits, signs, apostrophes, marks, wide spaces."""
    encoder = token_files.Encoder(token_files.tokenizer_file(), 2)
    parts = ["a", "Ré", "ß", "ÿ", "×", "É", "7", "42", ",", "...", "'", "'s", "'LL", "_", "~", "\u0301", "\u0327", "\u00a0", "\x1c", "\x85", "İ", "Σ", "漢", "²", "\x00", "µ", "</w>", "<|endoftext|>"]
    texts = [a + b + c for a in parts for b in parts for c in ["", *parts]]
    got = encoder.encode(texts)
    assert [np.frombuffer(ids, "<u2").tolist() for ids in got] == [library(text)[:-1] for text in texts]
