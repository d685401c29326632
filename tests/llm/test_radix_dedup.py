"""Removal of repeated byte strings against a search through every window."""

from __future__ import annotations

import hashlib
import random

import pytest

from strandline.llm import radix_dedup


def by_hand(rows, length=50):
    """rows: (id, bytes); a null id is the smallest."""
    rows = [(-(2**63) if i is None else i, data) for i, data in rows]
    first = {}
    for i, data in rows:
        for at in range(len(data) - length + 1):
            window = data[at : at + length]
            first[window] = min(i, first.get(window, i))
    for i, data in rows:
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if first[data[at : at + length]] < i:
                gone[at : at + length] = b"\x01" * length
        runs = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        yield i, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone, strict=True) if not g)


def check(frame):
    rows = [(r.doc_id, (r.text or "").encode()) for r in frame.collect()]
    got = sorted((-(2**63) if r.doc_id is None else r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept)) for r in radix_dedup.remove_repeats(frame).collect())
    assert got == sorted(by_hand(rows))


@pytest.fixture(scope="module")
def pasted(spark):
    """Invented texts of few letters, with shared passages of 40 to 70 and of 300 characters, some at the edges."""
    random.seed(11)
    letters = lambda n, of="abcdefgh \n": "".join(random.choice(of) for _ in range(n))
    shared = [letters(n) for n in (*range(44, 58), 70, 300, 300)] + ["é" * 60, "ab" * 40]
    rows = []
    for i in range(150):
        pieces = [random.choice([letters(random.randint(0, 90)), random.choice(shared)]) for _ in range(random.randint(0, 6))]
        rows.append((i * 7 % 150, "".join(pieces), "x"))
    rows += [(200 + i, rows[3][1], None) for i in range(5)] + [(3, rows[4][1], None), (None, rows[5][1], None)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5)


def test_pasted_passages(pasted):
    check(pasted)


def test_odd_rows(odd_documents, no_documents):
    check(odd_documents)
    assert radix_dedup.remove_repeats(no_documents).count() == 0


def test_all_documents(spark, sf001):
    rows = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    want = {i: (n, removed, runs, hashlib.sha256(kept).hexdigest()) for i, n, removed, runs, kept in by_hand(rows)}
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in radix_dedup.byte_repeats(spark, sf001).collect()}
    assert got == want
