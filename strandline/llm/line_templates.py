"""Lines that recur across documents, also where fields in them vary.

Lines are parsed down a tree of fixed depth: first by their number of words, then
by their leading words, where a word with a digit counts as variable.  Within a
leaf, each place of a line is judged by how many lines have the same word there.
Most words of a notice are as frequent as the notice itself, while the values of its
fields are rarer; so a line's template is made of the words that are at least as
frequent as the rarest of its most frequent 60%.  This compares words of one line only:
it does not depend on the size of the leaf, and it tells apart several templates in one leaf.

A line is boilerplate if the same line, or its template, is in several documents.
Spark counts lines, words and templates as plain rows.  Only leaves with different
lines need their words counted, and each different line is looked at once, however
many documents have it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strandline.llm import passages as ps
from strandline.llm.texts import flat_bytes, mix
from strandline.session import scratch_path, ship_package

#: Leading words that pick a leaf.
DEPTH = 3

#: Lines with fewer words have no template; they must recur as they are, in more documents.
LEAST_WORDS = 5

#: A line or template recurs in at least this many documents, a short line in the second number.
LEAST_DOCUMENTS, LEAST_FOR_SHORT = 3, 20

#: Least share of a line's words that are fixed; as many must be free of digits.
FIXED_SHARE = 0.6

#: A document with this share of its words in lines that others have as well, edited or not, is a copy, not a page with boilerplate.
COPIED_SHARE = 0.8

#: An edited copy of a line is known by this many words at its beginning or end.
EDGE_WORDS = 8


class Lines(NamedTuple):
    """Lines of several texts with two words or more that are not mostly numbers."""

    owner: np.ndarray  #: row number of the text
    number: np.ndarray  #: line number in its text, from 0
    n_words: np.ndarray
    leaf: np.ndarray
    line: np.ndarray  #: a hash of the whole line, white space aside
    head: np.ndarray  #: a hash of the first ``EDGE_WORDS`` words
    tail: np.ndarray  #: a hash of the last ones
    new: np.ndarray  #: whether the line is the first of its kind in its text
    words: np.ndarray  #: for each word of these lines a hash of leaf, place and word, or 0 with a digit in it
    text_words: np.ndarray  #: words of every text, all lines included


def read_lines(column: pa.Array) -> Lines:
    data, starts = flat_bytes(column)
    windows, offsets = ps.word_tokens(column)
    begins, ends, _ = ps.word_bounds(data, starts)
    digits = np.concatenate([[0], np.cumsum(data - np.uint8(0x30) < 10)])
    numbered = digits[ends] > digits[begins]
    breaks = np.union1d(np.flatnonzero(data == 0x0A) + 1, starts[:-1])
    cut = np.append(np.searchsorted(begins, breaks), len(begins))
    size = np.diff(cut)
    numbers = np.diff(np.concatenate([[0], np.cumsum(numbered)])[cut])
    kept = np.flatnonzero((size > 1) & (size - numbers >= FIXED_SHARE * size))
    owner = np.searchsorted(starts, breaks[kept], side="right") - 1
    first, n = cut[kept], size[kept]

    words = np.where(numbered, np.uint64(1), windows.tokens)
    leaf = mix(n.astype(np.uint64))
    for i in range(DEPTH):
        leaf = mix(leaf * np.uint64(0xA0761D6478BD642F) + np.where(i < n, words[np.minimum(first + i, first + n - 1)], np.uint64(0)))
    at = ps.expand(first, first + n - 1)
    place = (at - np.repeat(first, n)).astype(np.uint64)
    keyed = mix(np.repeat(leaf, n) + mix(words[at] + place * np.uint64(0xE7037ED1A0B428DB)))
    keyed[numbered[at]] = 0

    line = mix(windows.between(first, first + n) + n.astype(np.uint64))
    edge = np.minimum(n, EDGE_WORDS)
    head, tail = windows.between(first, first + edge), windows.between(first + n - edge, first + n)
    order, groups = ps.groups(owner, line)
    new = np.zeros(len(kept), bool)
    new[order[groups]] = True
    return Lines(owner, kept - np.searchsorted(breaks, starts[:-1])[owner], n, leaf, line, head, tail, new, keyed, np.diff(offsets))


LINE_COLUMNS = "id long, number long, n_words long, text_words long, leaf long, line long, head long, tail long, new boolean"


def _all_lines(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in ps.slices(parts, "text", ps.SLICE_BYTES):
        x = read_lines(part.column("text"))
        hashes = [v.view(np.int64) for v in (x.leaf, x.line, x.head, x.tail)]
        values = [part.column("id").to_numpy()[x.owner], x.number, x.n_words, x.text_words[x.owner], *hashes, x.new]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], LINE_COLUMNS.replace(" long", "").replace(" boolean", "").split(", "))


def _words_of_lines(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in ps.slices(parts, "text", ps.SLICE_BYTES):
        x = read_lines(part.column("text"))
        kept = x.new & (x.n_words >= LEAST_WORDS)
        words = x.words[np.repeat(kept, x.n_words)].view(np.int64)
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(x.n_words[kept])]).astype(np.int32), words)
        yield pa.RecordBatch.from_arrays([pa.array(x.leaf[kept].view(np.int64)), pa.array(x.line[kept].view(np.int64)), lists], ["leaf", "line", "words"])


def _written(table: DataFrame, name: str) -> DataFrame:
    """The table from a file: computed once, and small enough to broadcast only if its size says so."""
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _templates(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Lines (``line``) with their ``template`` and the frequency of its rarest word (``level``).

    Only lines in leaves that hold several different lines and recur are returned.
    """
    leaves = counts.filter(F.col("n_words") >= LEAST_WORDS).groupBy("leaf").agg(F.count("*").alias("kinds"), F.sum("n").alias("n"))
    leaves = _written(leaves.filter((F.col("kinds") > 1) & (F.col("n") >= LEAST_DOCUMENTS)).select("leaf"), "leaves")
    lines = texts.mapInArrow(_words_of_lines, "leaf long, line long, words array<long>").join(leaves, "leaf", "left_semi").dropDuplicates(["line"])
    lines = _written(lines.join(counts.select("line", "n"), "line"), "line-words")

    words = lines.select("line", "n", F.size("words").alias("n_words"), F.explode("words").alias("word")).filter("word <> 0")
    seen = words.groupBy("word").agg(F.sum("n").alias("seen")).filter(F.col("seen") >= LEAST_DOCUMENTS)
    ranked = words.join(seen, "word").groupBy("line", "n_words").agg(F.sort_array(F.collect_list(F.struct("seen", "word")), asc=False).alias("words"))
    least = F.ceil(F.col("n_words") * FIXED_SHARE).cast("int")
    levelled = ranked.filter(F.size("words") >= least).withColumn("level", F.element_at("words", least)["seen"])
    fixed = F.transform(F.filter("words", lambda w: w["seen"] >= F.col("level")), lambda w: w["word"])
    return levelled.select("line", F.xxhash64(F.sort_array(fixed)).alias("template"), "level")


def recurring_lines(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Hashes (``line``) of all lines that recur as they are or by their template.

    A template recurs if several documents have it and if it is at least half as frequent as
    its words: frequent words that meet by chance are no template.
    """
    counts = _written(lines.filter("new").groupBy("line", "leaf", "n_words").agg(F.count("*").alias("n")), "line-counts")
    least = F.when(F.col("n_words") < LEAST_WORDS, LEAST_FOR_SHORT).otherwise(LEAST_DOCUMENTS)
    same = counts.filter(F.col("n") >= least).select("line")

    templates = _written(_templates(texts, counts), "templates")
    used = lines.filter("new").join(templates, "line").groupBy("template", "level", "id").agg(F.count("*").alias("n"))
    used = used.groupBy("template", "level").agg(F.count("*").alias("documents"), F.sum("n").alias("n"))
    used = used.filter((F.col("documents") >= LEAST_DOCUMENTS) & (2 * F.col("n") >= F.col("level")))
    return same.union(templates.join(used, "template", "left_semi").select("line")).distinct()


def _cuts(lines: DataFrame, recurring: DataFrame) -> DataFrame:
    """Numbers of the lines to cut (``gone``) for each ``id`` that is no copy of other documents.

    Copies that were edited here and there share their untouched lines.  Their other lines still begin or
    end like those of the other copies, which tells them from pages with text of their own.
    """
    # Whatever copies share, each of them has recurring lines, so other documents need not be looked at.
    marked = lines.join(recurring.withColumn("recurs", F.lit(True)), "line", "left").drop("line", "leaf", "new")
    noticed = marked.withColumn("noticed", F.max("recurs").over(Window.partitionBy("id")))
    lines = _written(noticed.filter("noticed").drop("noticed"), "noticed-lines")
    found = _words_in_lines(lines.filter("recurs"), "text_words").withColumnRenamed("numbers", "gone")
    pages = _written(found.filter(F.col("words") < COPIED_SHARE * F.col("text_words")), "pages")

    # Two copies without a third are no such copies: their own lines do not recur, and notices in them are cut as elsewhere.
    edges = F.explode(F.array_distinct(F.array("head", "tail"))).alias("edge")
    owners = lines.select(edges, F.hash("id").alias("owner")).groupBy("edge").agg(F.count("*").alias("n"), F.min("owner").alias("a"), F.max("owner").alias("b"))
    shared = _written(owners.filter((F.col("n") >= LEAST_DOCUMENTS) & F.expr("a < b")).select("edge"), "line-edges")
    others = lines.filter("recurs IS NULL").select("id", "number", "n_words", edges)
    copied = _words_in_lines(others.join(shared, "edge", "left_semi")).select("id", F.col("words").alias("copied"))
    words = F.col("words") + F.coalesce("copied", F.lit(0))
    return pages.join(copied, "id", "left").filter(words < COPIED_SHARE * F.col("text_words")).select("id", "gone")


def _words_in_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """The ``numbers`` of each document's given lines and their ``words`` in all; equal rows share an id and count once."""
    held = lines.groupBy("id", *columns).agg(F.collect_set(F.struct("number", "n_words")).alias("lines"))
    words = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["n_words"])
    return held.select("id", *columns, F.col("lines")["number"].alias("numbers"), words.alias("words"))


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, gone: pd.Series) -> pd.Series:
    """Texts without the lines at the given numbers; null where there are none."""

    def cut(text: str, numbers: np.ndarray) -> str:
        out = set(numbers.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in out)

    return pd.Series([None if numbers is None else cut(text, numbers) for text, numbers in zip(texts, gone, strict=True)], dtype=object)


def drop_recurring_lines(documents: DataFrame, text_column: str = "text", count: bool = True) -> DataFrame:
    """Documents without their recurring lines.

    Returns all columns of the input with the new text, and with ``count`` also
    ``n_lines_dropped`` behind them.  A document with ``COPIED_SHARE`` of its words in lines
    that others have as well, edited or not, is a copy of other documents rather than a page with boilerplate; it stays as it is, for
    whole-document deduplication to judge.  Lines of one word and lines that are mostly
    numbers stay.  Null and empty texts stay.  Repeated rows stay; each counts as a document.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64(*documents.columns).alias("id"))
    texts = documents.select(F.xxhash64(*documents.columns).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    lines = _written(texts.mapInArrow(_all_lines, LINE_COLUMNS), "lines")
    cuts = _cuts(lines, _written(recurring_lines(texts, lines), "recurring-lines"))
    joined = rows.join(cuts, "id", "left")
    text = F.col("row").getField(text_column)
    left = F.coalesce(_without_lines(F.when(F.col("gone").isNotNull(), text), "gone"), text)
    columns = [(left if name == text_column else F.col("row").getField(name)).alias(name) for name in documents.columns]
    return joined.select(*columns, *([F.coalesce(F.size("gone"), F.lit(0)).alias("n_lines_dropped")] if count else []))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that recur across documents."""
    left = drop_recurring_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return left.select("doc_id", "n_lines_dropped", "text")


def without_boilerplate(documents: DataFrame) -> DataFrame:
    """Documents, with the same columns, without recurring lines; ``n_chars`` follows the text."""
    left = drop_recurring_lines(documents, count=False)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in left.columns else left
