"""Edit fingerprints: the walk against a plain loop, edited copies, next texts and odd rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from strandline.llm import edit_fingerprints as ef


def walk_by_hand(text: str) -> list[int]:
    codes, at, noted, doublings, step = ef._codes(text), 0, [], 0, 0
    while len(text) and codes[at]:
        noted.append(int(codes[at] % 64 + 1))
        at += int(ef._MOVES[step % 4096, codes[at]])
        step += 1
    while ef.sample_steps(doublings)[-1] < len(noted):
        doublings += 1
    return [noted[s] for s in ef.sample_steps(doublings) if s < len(noted)]


def test_all_walks_together_match_a_plain_loop():
    # Invented texts of very different lengths.
    texts = ["", "a", "abc" * 5, "é漢🙂" * 40, "long text " * 700, "x" * 2000]
    for row, text in zip(ef.embed(texts), texts, strict=True):
        assert list(row[row > 0]) == walk_by_hand(text)


def test_likeness_follows_edits():
    letters = random.Random(3)
    text = "".join(letters.choice("abcdefghijklmnop ") for _ in range(4000))
    few = text[:1000] + "inserted" + text[1000:2500] + text[2503:]
    other = "".join(letters.choice("abcdefghijklmnop ") for _ in range(4000))
    symbols = ef.embed([text, text, few, text[:3000] + other[:1000], other])
    same, edited, quarter, unrelated = ef.likeness(np.repeat(symbols[:1], 4, axis=0), symbols[1:])
    assert same == 1 and edited > 0.5 and 0.6 < quarter < 0.9 and unrelated < 0.2


def test_strings_round_trip():
    symbols = ef.embed(["some text", "another, much longer text " * 30])
    assert (ef.to_symbols(ef.to_strings(symbols), symbols.shape[1]) == symbols).all()


def next_texts(texts: dict[int, str]) -> dict[int, str]:
    ids = sorted(texts)
    return {i: texts[j] for i, j in zip(ids, ids[1:] + ids[:1], strict=True)}


def test_all_documents(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    following = next_texts(texts)
    rows = ef.edited_likeness(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        text, quarter = texts[r.doc_id], len(texts[r.doc_id]) // 4
        edited = text[: len(text) - quarter] + following[r.doc_id][:quarter]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
    by_text = {}
    assert all(by_text.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint for r in rows)
    different = [r for r in rows if texts[r.doc_id] != following[r.doc_id]]
    assert sum(r.near_edited > r.near_next for r in different) > 0.99 * len(different)


def test_one_document_is_its_own_next(spark, tmp_path):
    spark.createDataFrame([(7, "a single text")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    row = ef.edited_likeness(spark, str(tmp_path)).first()
    assert row.edited_sha256 == hashlib.sha256(b"a single ta s").hexdigest() and row.near_next == 1


def test_odd_rows(odd_documents, no_documents, tmp_path):
    rows = ef.fingerprint_texts(odd_documents).collect()
    assert len(rows) == odd_documents.count() and sum(r.fingerprint == "" for r in rows) == 2
    assert ef.fingerprint_texts(no_documents).count() == 0
    odd_documents.write.parquet(str(tmp_path / "odd/documents.parquet"))
    no_documents.write.parquet(str(tmp_path / "none/documents.parquet"))
    assert ef.edited_likeness(odd_documents.sparkSession, str(tmp_path / "odd")).count() == len(rows)
    assert ef.edited_likeness(odd_documents.sparkSession, str(tmp_path / "none")).count() == 0


def test_near_twins(spark):
    letters = random.Random(9)
    base = "".join(letters.choice("abcdefghijklmnop ") for _ in range(3000))
    rows = [(1, base), (2, base), (3, base[:2900] + "changed at the end"), (4, None), (5, base[::-1]), (6, "ab"), (7, "ab"), (None, base)]
    prints = ef.fingerprint_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.twin_id for r in ef.near_twins(prints).collect()} == {2: 1, 3: 1, 7: 6}
