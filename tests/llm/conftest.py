"""Documents made up for the tests, with odd rows, and the tables folder."""

from __future__ import annotations

import pytest

#: Invented texts: null, empty, blank, one word, ties, repeats, odd characters, a long one.
ODD_TEXTS = [
    None, "", " ", "\n\t ", "word", "word", "WORD", "two words", "a\x00b \x85   c", "ünï çödé 漢字 Привет мир 🙂🙂",
    "don't we'll  double  spaces   ", "x" * 3000, "ab " * 4000, "1234567 89 ,.;!? --", "two words",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows with repeated and null ids, and extra columns named like results."""
    rows = [(i, text, "x", 1) for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", "x", 1), (3, "id again", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, score int")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")
