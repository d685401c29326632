"""Language labels: accuracy on documents kept from learning, mixed texts, scripts and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from strandline.llm import language


def test_held_out_accuracy(spark, sf001):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = language.document_languages(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(labels)
    hidden = [r for r in rows if r.held_out]
    assert 0.15 < len(hidden) / len(rows) < 0.25
    assert sum(r.lang_pred == labels[r.doc_id] for r in hidden) > 0.97 * len(hidden)
    assert all(0 <= r.score <= 1 for r in rows)


def model_of(spark):
    # Invented texts in English, German and Russian.
    rows = [
        ("en", "the house and the garden with the old tree where they were thinking"),
        ("de", "das haus und der garten mit dem alten baum wo sie gedacht haben"),
        ("ru", "дом и сад со старым деревом где они думали"),
        (None, "unlabelled"), ("en", None),
    ]
    return language.learn_languages(spark.createDataFrame(rows * 3, "lang string, text string"))


def test_mixed_text_has_spans(spark):
    text = "The garden with the old house, " * 3 + "сад со старым деревом " * 2 + "und der garten mit dem alten haus " * 2
    row = language.identify_languages(spark.createDataFrame([(1, text)], "doc_id long, text string"), model_of(spark)).first()
    assert [(s.lang, s.words) for s in row.spans] == [("en", 18), ("ru", 8), ("de", 14)]
    assert row.lang_pred == "en" and 0.3 < row.score < 0.6


def test_odd_rows(spark, odd_documents, no_documents):
    model = model_of(spark)
    rows = language.identify_languages(odd_documents, model).collect()
    assert len(rows) == odd_documents.count()
    wordless = [r for r in rows if r.lang_pred == "und"]
    assert len(wordless) == 5 and all(r.score == 0 and r.spans == [] for r in wordless)
    assert language.identify_languages(no_documents, model).count() == 0


def test_nothing_to_learn_from(no_documents, odd_documents):
    model = language.learn_languages(no_documents)
    assert {r.lang_pred for r in language.identify_languages(odd_documents, model).collect()} == {"und"}


def test_wordless_documents_go(spark):
    rows = [(1, "some words", "en", "a"), (2, "123 ...", "en", "a"), (3, None, None, None), (None, "more words", "en", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    kept = language.keep_identified(documents)
    assert kept.columns == documents.columns
    assert sorted(r.text for r in kept.collect()) == ["more words", "some words"]


def test_labels_match_a_search_over_all_paths():
    """Four words in three languages: every assignment scored by itself."""
    from itertools import product

    random = np.random.default_rng(5)
    for _ in range(20):
        scores = random.normal(size=(4, 3)).astype(np.float32) * 6
        words = language.Words(np.arange(4), np.arange(4), np.zeros(4, np.uint8), np.zeros(4, np.int64))
        model = language.Model(["a", "b", "c"], scores, np.ones((1, 3), bool))
        value = lambda path: sum(scores[i, x] for i, x in enumerate(path)) - language.SWITCH_PENALTY * sum(a != b for a, b in zip(path, path[1:]))
        assert abs(value(language.label_words(words, model, 1)) - max(map(value, product(range(3), repeat=4)))) < 1e-3


def test_marks_count_with_a_letter_only(spark):
    texts = ["\u0301", "7\u0301 \u0301\u0301!", "e\u0301t\u0301, \u0301a", "\u0301b", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", language.letters_only(F.col("text")).alias("x")).collect()
    assert [r.x for r in sorted(rows)] == ["", "", "e\u0301t\u0301 a", "b", ""]
