"""Exact removal of word passages that an earlier document already holds.

Windows of 50 words, one from each word, stand for the nodes of that depth in a suffix
tree: what is cut depends only on which windows several documents hold, so no tree is
built and suffixes are not put in order.  Windows are compared by 64-bit hashes, in
groups that fit in memory.  A group is picked by a prefix: the anchor gram of a window
(see ``passages``) where few parts of the corpus share it, and the whole window where
many do.  Windows whose anchor gram lies in one document only cannot repeat and are
left out beforehand.  Neighbouring repeats join to longer ones when they are cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.llm import passages as ps
from strandline.llm.texts import flat_bytes, mix
from strandline.session import ship_package

GRAM = 16

#: A gram in more parts than this is too short a prefix to keep a group small.
SHORT_PREFIX_PARTS = 16

SUFFIXES = 1


def remove_repeated_words(documents: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word covered by ``length`` consecutive words that also start in a document with a smaller id.

    Words are runs of bytes other than space and U+0009 to U+000D.  Passages are
    judged on the input, not on what is left, and never cross documents.  Returns
    ``id_column``, ``n_words``, ``n_removed`` and ``kept``, the other words joined
    by one space, one row for each input row.  A null text has no words; a null id
    counts as the smallest; rows with equal ids do not remove each other's words.
    Other columns are not read.  ``length`` is more than GRAM.
    """
    if length <= GRAM:
        raise ValueError(f"length must be more than {GRAM}")
    spark = documents.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = ps.in_parts(documents, id_column, text_column, parts)

    def suffixes(part: pa.RecordBatch, grams: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of each suffix that may repeat: first word, full-depth key, prefix that picks its group, document id."""
        windows, starts = ps.word_tokens(part.column("text"))
        found = ps.find_anchors(windows, starts, length, GRAM)
        at, shared = ps.look_up(ps.short(found.gram), grams)
        first, last = found.first[shared], found.last[shared]
        begin, n = ps.expand(first, last), last - first + 1
        deep = windows.between(begin, begin + length)
        prefix = np.where(np.repeat(spread[at[shared]] > SHORT_PREFIX_PARTS, n), deep, np.repeat(found.gram[shared], n))
        return begin, deep, mix(prefix), np.repeat(part.column("id").to_numpy()[found.owner[shared]], n)

    def ask(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        """Each distinct suffix of this part once, to the group of its prefix."""
        shared = ps.by_key(*ps.unpack(replies, "u8", "u4")[1:])
        rows = [(np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),)]
        rows += [suffixes(part, *shared)[1:] for part in ps.text_slices(table)]
        deep, prefix, owner = map(np.concatenate, zip(*rows, strict=True))
        sent, first = ps.distinct_keys(deep, owner)
        order, starts = ps.groups(deep >> ps.ONE)
        return ps.messages(SUFFIXES, ps.bucket_of(prefix[order[starts]], parts), key[0].as_py(), sent, first)

    def subtree(key: tuple, table: pa.Table) -> pa.Table:
        """Bring the group's equal windows together and tell their parts the smallest document that has them."""
        return ps.first_documents(SUFFIXES, *ps.unpack(table, "u8", "i8"))

    def cut(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        grams = ps.by_key(*ps.unpack(replies, "u8", "u4", kind=ps.GRAMS)[1:])
        known = ps.by_key(*ps.unpack(replies, "u8", "i8", kind=SUFFIXES)[1:])
        out = [_NOTHING]
        for part in ps.text_slices(table):
            begin, deep, _, owner = suffixes(part, *grams)
            data, starts = flat_bytes(part.column("text"))
            first, end, words = ps.word_bounds(data, starts)
            gone = ps.covered_tokens(begin[ps.later(deep, owner, *known)], length, len(first))
            out.append(_cut_words(part, data, first, end, words, gone))
        return pa.concat_tables(out)

    grams = ps.shared_grams(parted, ps.word_tokens, length, GRAM, parts)
    asked = parted.groupBy("part").cogroup(grams.groupBy("receiver")).applyInArrow(ask, ps.MESSAGE)
    nodes = asked.groupBy("kind", "receiver").applyInArrow(subtree, ps.MESSAGE)
    replies = grams.union(nodes).groupBy("receiver")
    left = parted.groupBy("part").cogroup(replies).applyInArrow(cut, "id long, n_words long, n_removed long, kept binary")
    left = left.withColumn("kept", F.col("kept").cast("string")).withColumn("id", F.when(F.col("id") != ps.NO_ID, F.col("id")))
    return left.withColumnRenamed("id", id_column)


_NOTHING = pa.table({"id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "kept": pa.array([], pa.binary())})


def _cut_words(part: pa.RecordBatch, data: np.ndarray, first: np.ndarray, end: np.ndarray, words: np.ndarray, gone: np.ndarray) -> pa.Table:
    """Kept words of each document, each with one space behind it but the last."""
    first, end = first[~gone], end[~gone]
    left = np.concatenate([[0], np.cumsum(~gone)])[words]  # kept words before each document
    size = end - first + 1
    spaced = np.append(data, np.uint8(0x20))
    source = ps.expand(first, end)
    behind = np.cumsum(size) - 1
    source[behind] = len(data)
    text = spaced[source]
    bounds = np.concatenate([[0], np.cumsum(size)])[left]
    # Without the space behind each document's last word.
    last = bounds[1:][np.diff(left) > 0] - 1
    keep = np.ones(len(text), bool)
    keep[last] = False
    offsets = bounds - np.concatenate([[0], np.cumsum(np.diff(left) > 0)])
    kept = pa.Array.from_buffers(pa.binary(), len(words) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text[keep])])
    n_words = np.diff(words)
    return pa.table({"id": part.column("id"), "n_words": pa.array(n_words), "n_removed": pa.array(n_words - np.diff(left)), "kept": kept})


def word_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What exact removal of repeated 50-word passages leaves of every document."""
    left = remove_repeated_words(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
