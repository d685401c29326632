"""Benchmark leaks: exact and edited copies found, other texts left alone, alignment against a plain table."""

from __future__ import annotations

import random

import numpy as np

from strandline.llm import decontamination as dc


def align_by_hand(item, text):
    table = [[0] * (len(text) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if a == b else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


def test_alignment():
    numbers = np.random.default_rng(2)
    items, texts = numbers.integers(1, 5, (50, 9)).astype(np.uint64), numbers.integers(1, 5, (50, 30)).astype(np.uint64)
    score, _ = dc.align(items, texts)
    assert list(score) == [align_by_hand(a, b) for a, b in zip(items, texts, strict=True)]


def test_edited_copies(spark):
    """Invented items pasted whole, with every sixth word changed, with words left out, and not at all."""
    random.seed(8)
    words = lambda n: [f"w{random.randrange(3000)}" for _ in range(n)]
    items = {i: words(random.randint(12, 60)) for i in range(30)}
    rows, want = [], set()
    for i, item in items.items():
        changed = [w if k % 6 else "other" for k, w in enumerate(item)]
        fewer = [w for k, w in enumerate(item) if k % 9]
        for copy in (item, changed, fewer, [w.upper() for w in item], item[: len(item) // 4], []):
            rows.append((len(rows), " ".join(words(random.randint(0, 300)) + copy + words(random.randint(0, 50)))))
            if len(copy) > len(item) // 2:
                want.add((rows[-1][0], i))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in items.items()] + [(98, None), (99, "")], "item_id long, text string")
    found = dc.find_leaks(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    clean = dc.without_leaks(documents, benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in rows} - {i for i, _ in want}


def test_edited_copy_is_the_only_copy(spark):
    """Invented items of which the texts hold nothing but one copy each: a fifth of the words changed, or a word added after every two."""
    random.seed(5)
    items = [[f"w{random.randrange(10**6)}" for _ in range(random.choice([16, 40, 50, 59]))] for _ in range(60)]
    rows = []
    for i, item in enumerate(items):
        changed = set(random.sample(range(len(item)), len(item) // 5))
        copy = [f"new{k}" if k in changed else w for k, w in enumerate(item)] if i % 2 else [x for k, w in enumerate(item) for x in ([w, f"new{k}"] if k % 2 else [w])]
        rows.append((i, " ".join([*(f"before{k}" for k in range(i)), *copy, "after"])))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = dc.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(len(items))]


def test_all_documents(spark, sf001):
    """Every document with an item's whole text is found; what is found shares most of the item's words."""
    texts = {r.doc_id: " ".join((r.text or "").split()) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    items = {r.item_id: " ".join(r.text.split()) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    found = {(r.doc_id, r.item_id) for r in dc.benchmark_leaks(spark, sf001).collect()}
    assert {(i, j) for i, text in texts.items() for j, item in items.items() if item in text} <= found
    for i, j in found:
        item = items[j].lower().split()
        assert len(set(item) & set(texts[i].lower().split())) > 0.5 * len(set(item))


def test_odd_rows(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([(1, "two words"), (1, "two words"), (2, "word"), (3, "ab ab ab ab")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in dc.find_leaks(odd_documents, benchmark).collect())
    assert found == [(4, 2), (5, 2), (6, 2), (7, 1), (12, 3), (14, 1)]
    assert dc.find_leaks(no_documents, benchmark).count() == 0
    assert dc.find_leaks(odd_documents, benchmark.limit(0)).count() == 0
