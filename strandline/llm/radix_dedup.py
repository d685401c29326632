"""Exact removal of byte passages that an earlier document already holds.

A depth-limited radix sort orders suffixes only through their first 50 bytes,
most significant digit first.  The digits are not single bytes but growing
stretches around the anchor of a window (see ``passages``):

1. the anchor gram: groups with one document are finished;
2. the whole stretch of neighbouring windows that share the anchor: all windows of
   a repeated stretch repeat, and a gram with one kind of stretch is finished;
3. the full 50 bytes of the windows still open: equal groups are exactly the
   repeated windows.

Each pass sorts only what the pass before left open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.llm import passages as ps
from strandline.llm.texts import Windows, flat_bytes, mix
from strandline.session import ship_package

GRAM = 24

STRETCHES, OPEN_GRAMS, WINDOWS = 1, 2, 3


def _stretches(part: pa.RecordBatch, length: int) -> tuple[ps.Anchors, Windows, np.ndarray]:
    """Anchors of a slice, its window hashes, and a hash of each whole stretch with its anchor's place."""
    windows, starts = ps.byte_tokens(part.column("text"))
    found = ps.find_anchors(windows, starts, length, GRAM)
    shape = (found.last - found.first).astype(np.uint64) << np.uint64(32) | (found.place - found.first).astype(np.uint64)
    return found, windows, mix(windows.between(found.first, found.last + length) + shape)


def remove_repeats(documents: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Strings are judged on the input, not on what is left, and never cross
    documents.  Returns ``id_column``, ``n_bytes``, ``spans`` (removed runs as
    start and end, in bytes) and ``kept binary``, one row for each input row.  A
    null text is empty; a null id counts as the smallest; rows with equal ids do
    not remove each other's text.  Other columns are not read.  ``length`` is more
    than GRAM.
    """
    if length <= GRAM:
        raise ValueError(f"length must be more than {GRAM}")
    spark = documents.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = ps.in_parts(documents, id_column, text_column, parts)

    def ask_stretches(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        """Second digit: the distinct stretches under shared grams, and for each gram its stretch."""
        shared = np.sort(ps.unpack(replies, "u8")[1])
        rows = [(np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))]
        for part in ps.text_slices(table):
            found, _, stretch = _stretches(part, length)
            _, kept = ps.look_up(ps.short(found.gram), shared)
            rows.append((found.gram[kept], stretch[kept], part.column("id").to_numpy()[found.owner[kept]]))
        gram, stretch, owner = map(np.concatenate, zip(*rows, strict=True))
        me = key[0].as_py()
        sent, first = ps.distinct_keys(stretch, owner)
        # The lowest bit of a gram tells whether this part alone has several stretches for it.
        grams, one = ps.distinct_keys(gram, (stretch >> np.uint64(16)).astype(np.int64))
        return pa.concat_tables([
            ps.messages(STRETCHES, ps.bucket_of(sent, parts), me, sent, first),
            ps.messages(OPEN_GRAMS, ps.gram_bucket(grams, parts), me, ps.short(grams) | grams & ps.ONE, one),
        ])

    def answer_stretches(key: tuple, table: pa.Table) -> pa.Table:
        kind, entries = key[0].as_py(), ps.unpack(table, "u8", "i8")
        return ps.first_documents(kind, *entries) if kind == STRETCHES else ps.differing(kind, *entries)

    def judged(table: pa.Table, replies: pa.Table) -> Iterator[tuple]:
        """Each slice with its anchors, window hashes and document ids, and which stretches repeat or are open."""
        known = ps.by_key(*ps.unpack(replies, "u8", "i8", kind=STRETCHES)[1:])
        grams = np.sort(ps.unpack(replies, "u8", kind=OPEN_GRAMS)[1])
        for part in ps.text_slices(table):
            found, windows, stretch = _stretches(part, length)
            owner = part.column("id").to_numpy()[found.owner]
            repeats = ps.later(stretch, owner, *known)
            _, several = ps.look_up(ps.short(found.gram), grams)
            yield part, found, windows, owner, repeats, several & ~repeats

    def ask_windows(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        """Third digit: the distinct windows of open stretches."""
        rows = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        for _, found, windows, owner, _, is_open in judged(table, replies):
            first, last = found.first[is_open], found.last[is_open]
            window = ps.expand(first, last)
            rows.append((windows.between(window, window + length), np.repeat(owner[is_open], last - first + 1)))
        sent, earliest = ps.distinct_keys(*map(np.concatenate, zip(*rows, strict=True)))
        return ps.messages(WINDOWS, ps.bucket_of(sent, parts), key[0].as_py(), sent, earliest)

    def answer_windows(key: tuple, table: pa.Table) -> pa.Table:
        return ps.first_documents(WINDOWS, *ps.unpack(table, "u8", "i8"))

    def cut(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        known = ps.by_key(*ps.unpack(replies, "u8", "i8", kind=WINDOWS)[1:])
        out = [_NOTHING]
        for part, found, windows, owner, repeats, is_open in judged(table, replies):
            data, starts = flat_bytes(part.column("text"))
            first, last = found.first[is_open], found.last[is_open]
            window = ps.expand(first, last)
            window = window[ps.later(windows.between(window, window + length), np.repeat(owner[is_open], last - first + 1), *known)]
            window = np.concatenate([window, ps.expand(found.first[repeats], found.last[repeats])])
            out.append(_cut_bytes(part, data, starts, ps.covered_tokens(window, length, len(data))))
        return pa.concat_tables(out)

    def asked(ask, replies: DataFrame) -> DataFrame:
        return parted.groupBy("part").cogroup(replies.groupBy("receiver")).applyInArrow(ask, ps.MESSAGE).groupBy("kind", "receiver")

    grams = ps.shared_grams(parted, ps.byte_tokens, length, GRAM, parts)
    stretches = asked(ask_stretches, grams).applyInArrow(answer_stretches, ps.MESSAGE)
    repeated = asked(ask_windows, stretches).applyInArrow(answer_windows, ps.MESSAGE)
    replies = stretches.union(repeated).groupBy("receiver")
    left = parted.groupBy("part").cogroup(replies).applyInArrow(cut, "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    return left.withColumn("id", F.when(F.col("id") != ps.NO_ID, F.col("id"))).withColumnRenamed("id", id_column)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


_NOTHING = pa.table({"id": pa.array([], pa.int64()), "n_bytes": pa.array([], pa.int64()), "spans": pa.array([], _SPANS), "kept": pa.array([], pa.binary())})


def _cut_bytes(part: pa.RecordBatch, data: np.ndarray, starts: np.ndarray, gone: np.ndarray) -> pa.Table:
    """Kept bytes of each document and its removed runs; a run never crosses documents."""
    before = np.concatenate([[False], gone[:-1]]) if len(gone) else gone
    after = np.concatenate([gone[1:], [False]]) if len(gone) else gone
    is_start, is_end = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    is_start[starts[:-1]] = True
    is_end[starts[1:] - 1] = True
    begins = np.flatnonzero(gone & (~before | is_start[: len(gone)]))
    ends = np.flatnonzero(gone & (~after | is_end[: len(gone)])) + 1
    cuts = np.searchsorted(begins, starts)
    home = starts[np.repeat(np.arange(len(starts) - 1), np.diff(cuts))]
    runs = pa.StructArray.from_arrays([pa.array(begins - home), pa.array(ends - home)], names=["start", "end"])
    kept = np.concatenate([[0], np.cumsum(~gone)])[starts]
    left = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(data[~gone])])
    spans = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), runs).cast(_SPANS)
    return pa.table({"id": part.column("id"), "n_bytes": pa.array(np.diff(starts)), "spans": spans, "kept": left})


def byte_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What exact removal of repeated 50-byte strings leaves of every document."""
    left = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
