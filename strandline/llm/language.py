"""Language of a text, word by word, for texts that may mix languages.

The script of a word narrows the languages that it can be in.  Letter trigrams
then score the word in each of those languages, and a Viterbi pass over the
words, with a penalty for every change of language, labels spans.  The language
that holds most letters is the text's language.

Both tables of the model, trigram counts and the scripts each language is
written in, are counted by Spark over all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

from strandline.llm.texts import slices
from strandline.session import ship_package

# First and last code points of the main blocks of each script (Unicode).
SCRIPTS = {
    "latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}

UNDETERMINED = "und"

#: Trigrams are counted in this many hash buckets; the scripts follow behind them.
BUCKETS = 1 << 16

#: Loss in log probability for a change of language between two words.
SWITCH_PENALTY = 8.0

#: A language can be in a script that at least this share of its words use.
SCRIPT_SHARE = 0.01

SLICE_BYTES = 2 << 20


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray  #: log probability, trigram bucket x language
    allowed: np.ndarray  #: script x language


def letters_only(text: Column) -> Column:
    """Lower-cased letters with one space between words; null becomes empty.  A combining mark counts with its letter only."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+\p{M}*|^\p{M}+", " "))


def _script_table() -> np.ndarray:
    """Script number for each code point below 0x10000; 0 is any other script."""
    table = np.zeros(0x10000, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), start=1):
        for first, last in ranges:
            table[first : last + 1] = number
    return table


class Words(NamedTuple):
    """Words of several texts in a row."""

    buckets: np.ndarray  #: trigram bucket of each letter
    starts: np.ndarray  #: first letter of each word
    scripts: np.ndarray  #: script of each word's first letter
    texts: np.ndarray  #: number of the text of each word


def read_words(texts: list[str], script_table: np.ndarray) -> Words:
    """Cut texts of letters and single spaces into words; every letter has a trigram with its neighbours."""
    codes = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le", "replace"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    letter = codes != 32
    at = np.flatnonzero(letter)
    first = np.flatnonzero(letter[at] & ~letter[at - 1])
    mixed = codes[at - 1] * np.uint32(0x9E3779B1) + codes[at]
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77) + codes[at + 1]
    mixed = (mixed ^ (mixed >> np.uint32(13))) * np.uint32(0xC2B2AE3D)
    scripts = script_table[np.minimum(codes[at[first]], 0xFFFF)]
    owners = np.searchsorted(np.cumsum(lengths), at[first] - 1, side="right")
    return Words((mixed >> np.uint32(16)).astype(np.int64) % BUCKETS, first, scripts, owners)


def _count(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: how often each language has each trigram bucket, and each script as BUCKETS + its number."""
    table = _script_table()
    width = BUCKETS + len(SCRIPTS) + 1
    counts: dict[str, np.ndarray] = {}
    for part in slices(texts, "letters", SLICE_BYTES):
        names = np.array(part.column("lang").to_pylist(), object)
        letters = np.array(part.column("letters").to_pylist(), object)
        for name in set(names):
            words = read_words(list(letters[names == name]), table)
            total = counts.setdefault(name, np.zeros(width, np.int64))
            total += np.bincount(words.buckets, minlength=width)
            total += np.bincount(words.scripts + np.int64(BUCKETS), minlength=width)
    for name, total in counts.items():
        kept = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(kept), pa.string()), pa.array(kept, pa.int64()), pa.array(total[kept], pa.int64())], ["lang", "feature", "n"])


def learn_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> Model:
    """Count trigrams and scripts of every labelled text; rows without text or label teach nothing.

    The counts that reach the Spark driver are bounded by the number of
    languages times ``BUCKETS``.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(letters_only(F.col(text_column)).alias("letters"), F.col(lang_column).alias("lang")).filter("lang IS NOT NULL AND letters <> ''")
    counted = rows.mapInArrow(_count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(languages)))
    numbers = counted["lang"].map({name: i for i, name in enumerate(languages)})
    counts[counted["feature"].to_numpy(np.int64), numbers.to_numpy(np.int64)] = counted["n"].to_numpy()
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    scores = np.log(grams / grams.sum(axis=0, keepdims=True)).astype(np.float32) if languages else grams.astype(np.float32)
    allowed = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0, keepdims=True), 1)
    return Model(languages, scores, allowed)


def label_words(words: Words, model: Model, n_texts: int) -> np.ndarray:
    """Language number of each word: the best path through its text, all texts advancing together."""
    n, width = len(words.starts), len(model.languages)
    scores = np.add.reduceat(model.scores[words.buckets], words.starts, axis=0)
    # Outside the scripts of a language its words cost more than any number of switches gains.
    allowed = model.allowed[words.scripts]
    scores[~allowed & allowed.any(axis=1, keepdims=True)] -= 1e4

    counts = np.bincount(words.texts, minlength=n_texts)
    order = np.argsort(-counts, kind="stable")
    order = order[: np.count_nonzero(counts)]
    begins = (np.cumsum(counts) - counts)[order]
    # Texts still running at each word number, longest first.
    running = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")

    before = np.empty((n, width), np.int8 if width < 128 else np.int32)  # language of the word before
    best = np.zeros((len(order), width), np.float32)
    own = np.arange(width)
    for step, lanes in enumerate(running):
        at = begins[:lanes] + step
        if step:
            top = best[:lanes].argmax(axis=1)
            changed = best[np.arange(lanes), top] - SWITCH_PENALTY
            stay = best[:lanes] >= changed[:, None]
            before[at] = np.where(stay, own, top[:, None])
            best[:lanes] = np.where(stay, best[:lanes], changed[:, None])
        best[:lanes] += scores[at]
    labels = np.empty(n, np.int64)
    now = best.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        lanes = running[step]
        at = begins[:lanes] + step
        labels[at] = now[:lanes]
        if step:
            now[:lanes] = before[at, now[:lanes]]
    return labels


def identify_languages(
    documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Main language of every whole text, its share of the letters, and the spans of each language.

    Returns ``id_column``, ``lang_pred``, ``score`` (0 to 1) and ``spans``, an
    array of (language, words) in text order.  A null text and one without
    letters get ``und``, score 0 and no spans.  Of languages with equally many
    letters, the first by name wins.  Repeated rows stay; other columns are not
    read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    rows = documents.select(F.col(id_column).alias("key"), letters_only(F.col(text_column)).alias("letters"))
    span = pa.struct([("lang", pa.string()), ("words", pa.int32())])

    def label(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = _script_table(), shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for part in slices(parts, "letters", SLICE_BYTES):
            n, width = part.num_rows, len(known.languages)
            words = read_words(part.column("letters").to_pylist(), table)
            if not width or not len(words.starts):
                main, share, spans = np.full(n, width), np.zeros(n), [[]] * n
            else:
                labels = label_words(words, known, n)
                letters = np.diff(words.starts, append=len(words.buckets))
                held = np.bincount(words.texts * width + labels, letters, n * width).reshape(n, width)
                total = held.sum(axis=1)
                main = np.where(total > 0, held.argmax(axis=1), width)
                share = held.max(axis=1) / np.maximum(total, 1)
                edge = np.flatnonzero(np.diff(words.texts, prepend=-1) | np.diff(labels, prepend=-1))
                runs = list(zip(names[labels[edge]], np.diff(edge, append=len(labels)).tolist(), strict=True))
                cut = np.searchsorted(words.texts[edge], np.arange(n + 1)).tolist()
                spans = [[{"lang": a, "words": b} for a, b in runs[i:j]] for i, j in zip(cut, cut[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(names[main], pa.string()), pa.array(share, pa.float64()), pa.array(spans, pa.list_(span))], ["key", "lang_pred", "score", "spans"])

    found = rows.select("key").schema.add("lang_pred", StringType()).add("score", DoubleType())
    spans_type = ArrayType(StructType().add("lang", StringType()).add("words", IntegerType()))
    return rows.mapInArrow(label, found.add("spans", spans_type)).withColumnRenamed("key", id_column)


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed fifth of the documents, by id, that the model does not learn from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_languages(documents.filter(~held_out()))
    found = identify_languages(documents, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))


def keep_identified(documents: DataFrame) -> DataFrame:
    """Documents, with all their columns, whose language can be told; those without any word go."""
    model = learn_languages(documents)
    # The whole row travels as the key, so no join has to bring it back.
    rows = documents.select(F.struct("*").alias("row"), "text")
    return identify_languages(rows, model, id_column="row").filter(F.col("lang_pred") != UNDETERMINED).select("row.*")
