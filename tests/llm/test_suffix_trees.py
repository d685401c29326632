"""Removal of repeated word passages against a search through every window."""

from __future__ import annotations

import hashlib
import random
import re

from strandline.llm import suffix_trees


def by_hand(rows, length=50):
    """rows: (id, text); a null id is the smallest."""
    rows = [(-(2**63) if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, words in rows:
        for at in range(len(words) - length + 1):
            window = tuple(words[at : at + length])
            first[window] = min(i, first.get(window, i))
    for i, words in rows:
        gone = [False] * len(words)
        for at in range(len(words) - length + 1):
            if first[tuple(words[at : at + length])] < i:
                gone[at : at + length] = [True] * length
        yield i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)


def check(frame):
    got = sorted((-(2**63) if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept) for r in suffix_trees.remove_repeated_words(frame).collect())
    assert got == sorted(by_hand([(r.doc_id, r.text) for r in frame.collect()]))


def test_pasted_passages(spark):
    """Invented texts of a few words, with shared passages of 45 to 60 and of 300 words."""
    random.seed(12)
    words = lambda n: "".join(random.choice(["tree", "Tree", "é", "a\x00b", "stone", "\x85"]) + random.choice([" ", "  ", "\n", "\t "]) for _ in range(n))
    shared = [words(n) for n in (*range(45, 58), 120, 300)] + ["same " * 60]
    rows = []
    for i in range(120):
        pieces = [random.choice([words(random.randint(0, 60)), random.choice(shared)]) for _ in range(random.randint(0, 5))]
        rows.append((i * 7 % 120, "".join(pieces), "x"))
    rows += [(200 + i, rows[3][1], None) for i in range(40)] + [(3, rows[4][1], None), (None, rows[5][1], None)]
    check(spark.createDataFrame(rows, "doc_id long, text string, kept string"))


def test_odd_rows(odd_documents, no_documents):
    check(odd_documents)
    assert suffix_trees.remove_repeated_words(no_documents).count() == 0


def test_all_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    want = {i: (n, removed, hashlib.sha256(kept.encode()).hexdigest()) for i, n, removed, kept in by_hand(rows)}
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in suffix_trees.word_repeats(spark, sf001).collect()}
    assert got == want
