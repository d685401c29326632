"""Training passages that copy or rework items of a benchmark.

Every item is searched for by its rarest word pairs, rare by their count in the
training texts.  Where a text has such a seed, the words around it are aligned with
the item (Smith-Waterman: the best local alignment, with gaps).  The score relative
to the item's length finds edited and paraphrased copies too.

An alignment of score s has at most one more run of equal words than it has errors,
so at least s - 1 of the item's neighbouring words are neighbours in the text too.
Seeds are all pairs of an item but its s - 2 most frequent: one of them is in every
copy, whichever words were changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from strandline.llm import passages as ps
from strandline.llm.near_duplicates import lower_case_words
from strandline.llm.texts import Windows
from strandline.session import ship_package

SEED_WORDS = 2

#: Items that travel to the tasks at once; a larger benchmark takes several passes over the texts.
BLOCK = 50_000


class Items(NamedTuple):
    """A block of benchmark items and their seeds, sorted."""

    ids: np.ndarray
    words: np.ndarray  #: word hashes of all items in a row
    starts: np.ndarray  #: offsets of the items in ``words``
    seeds: np.ndarray
    owner: np.ndarray  #: number of the item of each seed
    place: np.ndarray  #: its place in the item


def _read_items(rows: list) -> Items:
    words, starts = lower_case_words(pa.array([r.text or "" for r in rows], pa.string()))
    size = np.diff(starts)
    grams = np.maximum(size - SEED_WORDS + 1, (size > 0).astype(np.int64))
    owner = np.repeat(np.arange(len(rows)), grams)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(grams) - grams, grams)
    first = starts[owner] + place
    seeds = Windows(words).between(first, first + np.minimum(size, SEED_WORDS)[owner])
    order = np.argsort(seeds, kind="stable")
    return Items(np.array([r.item_id for r in rows], np.int64), words, starts, seeds[order], owner[order], place[order])


def _hits(words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of known seeds in a text's words, and the first index of each in ``seeds``."""
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    windows, places, found = Windows(words), [], []
    for size in range(1, SEED_WORDS + 1):  # items of one or two words are their own seed
        grams = windows.of_length(size)
        at, there = ps.look_up(grams, seeds)
        places.append(np.flatnonzero(there))
        found.append(np.searchsorted(seeds, grams[there]))
    return np.concatenate(places), np.concatenate(found)


def align(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each row of ``items`` with the same row of ``texts``: its score and last word.

    An equal word counts 1, a different, missing or added one -1; 0 is padding.
    """
    n, width = texts.shape
    steps = np.arange(width, dtype=np.int32)
    above = np.zeros((n, width + 1), np.int32)
    best, end = np.zeros(n, np.int32), np.zeros(n, np.int64)
    for i in range(items.shape[1]):
        word = items[:, i : i + 1]
        same = np.where((texts == word) & (word != 0), np.int32(1), np.int32(-1))
        row = np.maximum(np.maximum(above[:, :-1] + same, above[:, 1:] - 1), 0)
        # Added words: each place may continue the best one to its left, at 1 a step.
        row = np.maximum.accumulate(row + steps, axis=1) - steps
        top = row.argmax(axis=1)
        score = row[np.arange(n), top]
        end = np.where(score > best, top, end)
        best = np.maximum(best, score)
        above[:, 1:] = row
    return best, end


def _gather(values: np.ndarray, first: np.ndarray, low: np.ndarray, high: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``width`` values from ``first`` on, 0 outside ``low`` to ``high``."""
    at = first[:, None] + np.arange(width)
    inside = (at >= low[:, None]) & (at < high[:, None])
    return np.where(inside, values[np.clip(at, 0, len(values) - 1)], np.uint64(0))


def _matches(words: np.ndarray, starts: np.ndarray, items: Items, least: float) -> tuple[np.ndarray, ...]:
    """Text, item, score and last word of every alignment of at least ``least``, the best for each pair."""
    place, seed = _hits(words, items.seeds)
    text = np.searchsorted(starts, place, side="right") - 1
    # One seed can belong to several items.
    last = np.searchsorted(items.seeds, items.seeds[seed], side="right") if len(seed) else seed
    n = last - seed
    text, place, seed = np.repeat(text, n), np.repeat(place, n), ps.expand(seed, last - 1) if len(seed) else seed
    item = items.owner[seed]
    size = np.diff(items.starts)[item]
    # A stretch of four item lengths holds the copy, added words included, wherever in its second quarter the item's start would lie.
    block = (place - items.place[seed] - starts[text]) // np.maximum(size, 1)
    tried = np.unique(np.stack([text, item, block], axis=1), axis=0) if len(text) else np.zeros((0, 3), np.int64)
    tried = tried[np.argsort(np.diff(items.starts)[tried[:, 1]], kind="stable")]
    found = []
    at = 0
    while at < len(tried):
        longest = int(np.diff(items.starts)[tried[min(at + 511, len(tried) - 1), 1]])
        rows = tried[at : at + max(1, min(512, (1 << 21) // (4 * longest)))]
        at += len(rows)
        text, item, block = rows.T
        size = np.diff(items.starts)[item]
        longest = int(size.max())
        first = starts[text] + (block - 1) * size
        score, end = align(_gather(items.words, items.starts[item], items.starts[item], items.starts[item + 1], longest), _gather(words, first, starts[text], starts[text + 1], 4 * longest))
        share = score / size
        kept = share >= least
        found.append(np.stack([text, item, share, first + end - starts[text]], axis=1)[kept])
    rows = np.concatenate([np.zeros((0, 4)), *found])
    rows = rows[np.lexsort((rows[:, 3], -rows[:, 2], rows[:, 1], rows[:, 0]))]
    _, one = np.unique(rows[:, :2], axis=0, return_index=True)
    text, item, share, end = rows[one].T
    return text.astype(np.int64), item.astype(np.int64), share, end.astype(np.int64)


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, least: float = 0.5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) that whole training texts hold, also in edited form.

    Returns ``id_column``, ``item_id``, ``score`` (1 for an exact copy of the
    words, in any case) and ``last_word``, the place of the copy's last word; one
    row for each document and item with a score of ``least`` or more.  A copy has
    at least two of the item's words in a row, or its only word.  Texts and items
    without words match nothing; repeated rows each match.  Other columns are not
    read.  Items are read in blocks of BLOCK, each searched for in all texts.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col(id_column).alias("key"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    schema = rows.select("key").schema.add("item_id", LongType()).add("score", DoubleType()).add("last_word", LongType())
    listed = benchmark.select(F.col("item_id").cast("long"), "text").filter("item_id IS NOT NULL AND text IS NOT NULL")
    blocks = max(1, -(-listed.count() // BLOCK))
    found = None
    for number in range(blocks):
        block = listed.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).distinct().collect()
        leaks = _search(rows, _rarest(rows, _read_items(block), least), least, schema)
        found = leaks if found is None else found.union(leaks)
    return found.withColumnRenamed("key", id_column)


def _rarest(rows: DataFrame, items: Items, least: float) -> Items:
    """Keep the seeds of each item that are rarest in all texts, so many that every copy has one."""
    shared = rows.sparkSession.sparkContext.broadcast(np.unique(items.seeds))

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = shared.value
        total = np.zeros(len(seeds), np.int64)
        for part in ps.slices(parts, "text", ps.SLICE_BYTES):
            total += np.bincount(_hits(lower_case_words(part.column("text"))[0], seeds)[1], minlength=len(seeds))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["seed", "n"])

    counts = np.zeros(len(shared.value), np.int64)
    for seed, n in rows.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n")).collect():
        counts[seed] = n
    order = np.lexsort((items.place, counts[np.searchsorted(shared.value, items.seeds)], items.owner))
    rank = np.arange(len(order)) - np.searchsorted(items.owner[order], items.owner[order])
    size = np.diff(items.starts)
    score = np.ceil(least * size - 1e-9)  # the least whole score that counts
    kept = np.sort(order[rank < (size - score + 1)[items.owner[order]]])
    return items._replace(seeds=items.seeds[kept], owner=items.owner[kept], place=items.place[kept])


def _search(rows: DataFrame, items: Items, least: float, schema) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(items)

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ps.slices(parts, "text", ps.SLICE_BYTES):
            text, item, share, end = _matches(*lower_case_words(part.column("text")), shared.value, least)
            yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(text)), pa.array(shared.value.ids[item]), pa.array(share), pa.array(end)], ["key", "item_id", "score", "last_word"])

    return rows.mapInArrow(search, schema)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return find_leaks(read("documents"), read("benchmark"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents, with all their columns, that hold no benchmark item."""
    leaks = find_leaks(documents, benchmark).select(F.col("doc_id").alias("leak_id")).distinct()
    return documents.join(leaks, documents["doc_id"].eqNullSafe(leaks["leak_id"]), "left_anti")
