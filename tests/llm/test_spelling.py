"""Spelling variants against comparing every two words with the full edit matrix."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strandline.llm import spelling


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(counts: dict[str, int], times: float = 2) -> dict[str, tuple]:
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and edits(v, w) == 1] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return rows


@settings(max_examples=300, deadline=None)
@given(st.text("ab", min_size=1, max_size=7), st.sets(st.text("ab", max_size=8), max_size=60), st.integers(0, 3))
def test_scan_of_a_sorted_list(word, entries, shared):
    shared = min(shared, len(word))
    entries = sorted(e for e in entries if e[:shared] == word[:shared] and len(e) - len(word) in (0, 1))
    assert spelling.one_edit_away(word, entries, shared) == [e for e in entries if edits(word, e) == 1]


@pytest.mark.parametrize("looked_up", [7, 20_000])
def test_random_words(spark, monkeypatch, looked_up):
    """Short words over few letters, so that nearly all have neighbours, also where files are shared by tasks."""
    monkeypatch.setattr(spelling, "LOOKED_UP", looked_up)
    draw = random.Random(3)
    words = ["".join(draw.choices("aé🙂", k=draw.choice([1, 2, 5, 6, 7]))) for _ in range(1500)]
    words += ["internationally"] * 40 + ["internationaly"] * 9 + ["nternationaly"] * 3
    rows = spelling.group_variants(spark.createDataFrame([(w,) for w in words], "word string"), least_length=1, least_count=2).collect()
    want = plain({w: n for w, n in Counter(words).items() if n > 1})
    assert {r.word: tuple(r[1:]) for r in rows} == want and len(rows) == len(want)
    assert want["nternationaly"][1] == "internationally"


def test_all_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = spelling.group_variants(spelling.words_of(documents), least_count=60).collect()
    lower = lambda word: re.sub("[A-Z]+", lambda m: m[0].lower(), word)
    counts = Counter(lower(w) for r in documents.collect() for w in re.findall(spelling.WORD, r.text or ""))
    assert {r.word: tuple(r[1:]) for r in rows} == plain({w: n for w, n in counts.items() if n >= 60 and len(w) >= 5})


def test_odd_rows(spark, odd_documents, no_documents):
    rows = spelling.group_variants(spelling.words_of(odd_documents), least_length=4, least_count=1, times=1.5).collect()
    assert {r.word: r.n for r in rows if r.word[0] in "wx"} == {"word": 3, "words": 2, "x" * 3000: 1}
    assert next(r for r in rows if r.word == "words")[1:] == ("word", "word", 2, 1, 3)
    assert spelling.group_variants(spelling.words_of(no_documents)).count() == 0
    assert spelling.group_variants(odd_documents.select(F.lit(None).alias("word"))).count() == 0
