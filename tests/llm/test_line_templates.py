"""Recurring lines: fixed and variable boilerplate goes, other lines and copied documents stay."""

from __future__ import annotations

import random

import pytest

from strandline.llm import line_templates as lt


@pytest.fixture(scope="module")
def pages(spark):
    """Invented pages: own lines, a notice with a varying name, a menu line, and copies of one page."""
    random.seed(6)
    line = lambda n: " ".join(f"w{chr(97 + random.randrange(26))}{random.choice('xyzuv')}{random.choice('aeiou')}" for _ in range(n))
    rows, own = [], {}
    for i in range(60):
        own[i] = [line(random.randint(8, 20)) for _ in range(5)]
        names = random.choice(["anna", "bert", "carla", "dora"]) + chr(97 + i % 26)
        rows.append((i, "\n".join([*own[i][:2], f"This page was last edited by {names} on day {i} of the year", *own[i][2:], "Home | News | About us | Contact"]), "x"))
    copied = "\n".join(line(12) for _ in range(6))
    rows += [(100 + i, copied, None) for i in range(10)]
    return spark.createDataFrame(rows, "doc_id long, text string, line string"), own, copied


def test_boilerplate_goes(pages):
    documents, own, copied = pages
    left = lt.without_boilerplate(documents)
    assert left.columns == documents.columns
    texts = {r.doc_id: r.text for r in left.collect()}
    assert len(texts) == 70
    assert all(texts[i] == "\n".join(lines) for i, lines in own.items())
    assert all(texts[100 + i] == copied for i in range(10))


def test_odd_rows(odd_documents, no_documents):
    rows = lt.drop_recurring_lines(odd_documents)
    assert rows.columns == [*odd_documents.columns, "n_lines_dropped"]
    assert sorted(map(str, (r.text for r in rows.collect()))) == sorted(map(str, (r.text for r in odd_documents.collect())))
    assert lt.drop_recurring_lines(no_documents).count() == 0


def test_all_documents(spark, sf001):
    """License lines go from documents that are not mostly made of such lines; every other line stays in order."""
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = lt.document_lines(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        lines, left = texts[r.doc_id].split("\n"), r.text.split("\n")
        assert len(lines) - r.n_lines_dropped == len(left)
        rest = iter(lines)
        assert all(any(line == other for other in rest) for line in left)
    notice = "Licensed under the Apache License, Version 2.0."
    long = [r for r in rows if notice in texts[r.doc_id] and len(texts[r.doc_id].split()) > 60]
    assert long and not any(notice in r.text.split("\n") for r in long)


def test_rows_of_numbers_stay(spark):
    """Made-up tables: lines of six different numbers share their shape and nothing else."""
    draw = random.Random(1)
    rows = [(i, "\n".join(" ".join(str(draw.randrange(10**6)) for _ in range(6)) for _ in range(2)), i) for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_lines_dropped long")
    left = lt.without_boilerplate(documents)
    assert left.columns == documents.columns and sorted(map(tuple, left.collect())) == rows


def own_words(draw: random.Random, n: int) -> str:
    """Made-up words that no other line has."""
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=9)) for _ in range(n))


def test_fields_whose_values_recur(spark):
    """Both names come up in many lines, also beside another notice with the same beginning."""
    draw = random.Random(2)
    first, last = (["Anna", "Bert", "Carla", "Dora", "Emil", "Frida", "Georg", "Hanna"], ["Smith", "Jones", "Brown", "Young", "Green", "Stone", "Baker", "Wood"])
    notices = [f"This page was last edited by {a} {b}" for a in first for b in last] + ["This page was printed from our shop"] * 9
    own = [own_words(draw, 30) for _ in notices]
    documents = spark.createDataFrame([(i, f"{x}\n{y}") for i, (x, y) in enumerate(zip(own, notices, strict=True))], "doc_id long, text string")
    assert [r.text for r in lt.without_boilerplate(documents).orderBy("doc_id").collect()] == own


def test_pages_with_more_notices_than_text(spark):
    """Notices go where they outweigh the page's own words; short lines go if many documents have them."""
    draw = random.Random(3)
    notices = [own_words(draw, 11) for _ in range(6)] + ["All rights reserved."]
    own = [own_words(draw, 40) for _ in range(40)]
    documents = spark.createDataFrame([(i, "\n".join([x, *notices])) for i, x in enumerate(own)], "doc_id long, text string")
    rows = lt.drop_recurring_lines(documents).orderBy("doc_id").collect()
    assert [r.text for r in rows] == own and {r.n_lines_dropped for r in rows} == {7}


def test_frequent_words_that_meet_by_chance(spark):
    """Lines from a few words at each place share words with many others, and no template."""
    draw = random.Random(4)
    texts = ["It is the " + " ".join(f"{chr(97 + i)}{draw.choice('stuvwxyz')}" for i in range(9)) + "\n" + own_words(draw, 20) for _ in range(400)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in lt.without_boilerplate(documents).orderBy("doc_id").collect()] == texts


def test_edited_copies_stay(spark):
    """Copies of a made-up page, each with a word put into two of its long lines, keep the lines that they share."""
    draw = random.Random(5)
    page = [own_words(draw, 40) for _ in range(5)]
    texts = []
    for i in range(6):
        lines = [line.split() for line in page]
        for k in (0, i % 4 + 1):
            lines[k].insert(draw.randrange(10, 30), f"edit{chr(97 + i)}")
        texts.append("\n".join(map(" ".join, lines)))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in lt.without_boilerplate(documents).orderBy("doc_id").collect()] == texts
