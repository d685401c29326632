"""Groups of documents whose word shingles nearly agree.

One permutation hashing gives every document 256 slots: each shingle falls into one
slot by its hash, and a slot keeps its smallest.  An empty slot borrows from the
first filled slot in an order fixed for it (optimal densification), so short texts
are compared as reliably as long ones.  One byte of each slot is kept, the document's
sketch.  Documents that agree in a whole band of slots are candidates.

Candidates form stars: the members of a bucket are compared with its smallest
document, by their sketches.  Those that do not resemble it stay in the bucket and are
compared with further centres, until none is left.  Only pairs whose sketches promise a
near duplicate are looked at again, on their full shingle sets.

Two members that left a bucket through one centre were not compared with each
other.  Where such documents have not been linked by then, those outside the centre's
group are compared with the members around it in blocks, on the full sets, and only links
that join groups come out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from strandline.llm import passages as ps
from strandline.llm.texts import Windows, flat_bytes, mix
from strandline.session import checkpoint_root, ship_package

#: With 64 bands of 8 slots, a pair of similarity 0.8 shares none about once in 100,000 cases, and one of 0.3 shares any in one of 250.
BANDS, ROWS, SLOTS = 64, 8, 256

#: A similarity read off two sketches misses the true one by more than this less than once in 100,000 cases.
SLACK = 0.13

#: Members of a block when the groups around a centre are compared; two blocks meet in a task.
BLOCK = 1024

#: Rows of a partition in tables of ids.
PARTITION_ROWS = 500_000

#: A slice of texts holds at most 2 ** TEXT_BITS rows; shingle hashes have the other bits of a number.
TEXT_BITS = 14

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_EMPTY = np.uint64(2**64 - 1)
#: In row i, the slots that slot i borrows from, in order.
_LENDERS = np.argsort(mix(np.arange(SLOTS * SLOTS, dtype=np.uint64)).reshape(SLOTS, SLOTS), axis=1)
#: Slots of each band: every slot is in one of the first 32 and in one of the last 32.
LAYOUT = np.concatenate([np.arange(SLOTS), np.argsort(mix(np.arange(SLOTS, dtype=np.uint64)))]).reshape(BANDS, ROWS)


def lower_case_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word with A-Z lower-cased; also the word offsets of the texts."""
    data, starts = flat_bytes(column)
    begins, ends, offsets = ps.word_bounds(data, starts)
    return mix(Windows(ps._BYTE_VALUES[_LOWER[data]]).between(begins, ends) + (ends - begins).astype(np.uint64)), offsets


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted within each, and the n + 1 offsets of the texts.

    Only A-Z are lower-cased.  A text with fewer words than a shingle has all of them as its one shingle.
    """
    tokens, offsets = lower_case_words(column)
    counts = np.diff(offsets)
    size = np.minimum(counts, words)
    shingles = np.where(counts > 0, counts - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), shingles)
    first = np.arange(len(owner)) + np.repeat(offsets[:-1] - (np.cumsum(shingles) - shingles), shingles)
    hashes = Windows(tokens).between(first, first + size[owner]) >> np.uint64(TEXT_BITS)
    keyed = np.unique(owner.astype(np.uint64) << np.uint64(64 - TEXT_BITS) | hashes)
    owner = keyed >> np.uint64(64 - TEXT_BITS)
    return keyed & (_EMPTY >> np.uint64(TEXT_BITS)), np.searchsorted(owner, np.arange(len(counts) + 1))


def slots(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The slots of each set, without empty ones unless the set is empty."""
    n = len(offsets) - 1
    table = np.full(n * SLOTS, _EMPTY)
    at = np.repeat(np.arange(n) * SLOTS, np.diff(offsets)) + (hashes % np.uint64(SLOTS)).astype(np.int64)
    np.minimum.at(table, at, hashes)
    own = table.reshape(n, SLOTS)
    table = own.copy()
    row, slot = np.nonzero((own == _EMPTY) & (np.diff(offsets) > 0)[:, None])
    for turn in range(SLOTS):
        if not len(row):
            break
        lent = own[row, _LENDERS[slot, turn]]
        table[row, slot] = lent
        row, slot = row[lent == _EMPTY], slot[lent == _EMPTY]
    return table


def sketches(table: np.ndarray) -> np.ndarray:
    """One byte of every slot."""
    return (mix(table) >> np.uint64(56)).astype(np.uint8)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One key for each band of each sketch, different between bands."""
    rows = np.ascontiguousarray(sketch[:, LAYOUT]).view(np.uint64)[:, :, 0]
    return mix(mix(rows) + np.arange(1, BANDS + 1, dtype=np.uint64)).view(np.int64)


def _small_slices(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in ps.slices(parts, "text", ps.SLICE_BYTES):
        for start in range(0, part.num_rows, 1 << TEXT_BITS):
            yield part.slice(start, 1 << TEXT_BITS)


def _matrix(column: pa.Array) -> np.ndarray:
    return flat_bytes(column)[0].reshape(len(column), SLOTS)


def _signatures(rows: DataFrame, words: int) -> DataFrame:
    """Set size, two hashes of the whole set, and sketch of every row."""

    def sign(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _small_slices(parts):
            hashes, offsets = shingle_sets(part.column("text"), words)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(k)))]) for k in (1, 2)]
            one, two = ((x[offsets[1:]] - x[offsets[:-1]]).view(np.int64) for x in sums)
            packed = pa.array([row.tobytes() for row in sketches(slots(hashes, offsets))], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(offsets)), pa.array(one), pa.array(two), packed], ["id", "n_shingles", "one", "two", "sketch"])

    schema = rows.select("id").schema.add("n_shingles", LongType()).add("one", LongType()).add("two", LongType())
    return rows.mapInArrow(sign, schema.add("sketch", BinaryType()))


def _banded(classes: DataFrame) -> DataFrame:
    """A row for each band of each document: ``band`` and ``id``."""

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keys = band_keys(_matrix(part.column("sketch")))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(part.column("id").to_numpy(), BANDS))], ["band", "id"])

    return classes.select("id", "sketch").mapInArrow(cut, "band long, id long")


def _likeness(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Estimated similarity (``alike``) of each pair (a, b)."""

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            same = (_matrix(part.column("one")) == _matrix(part.column("two"))).mean(axis=1)
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(same)], ["a", "b", "alike"])

    one, two = (classes.select(F.col("id").alias(x), F.col("sketch").alias(y)) for x, y in (("a", "one"), ("b", "two")))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two").mapInArrow(compare, "a long, b long, alike double")


def _sets(rows: DataFrame, words: int) -> DataFrame:
    """Each row's sorted shingle hashes as bytes."""

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _small_slices(parts):
            hashes, offsets = shingle_sets(part.column("text"), words)
            packed = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer((offsets * 8).astype(np.int32)), pa.py_buffer(hashes)])
            yield pa.RecordBatch.from_arrays([part.column("id"), packed], ["id", "shingles"])

    return rows.mapInArrow(pack, rows.select("id").schema.add("shingles", BinaryType()))


def stored(table: DataFrame) -> DataFrame:
    """A checkpoint of a table of ids, with few partitions where it is small, as each later shuffle writes files for every one."""
    kept = table.checkpoint()
    return kept.coalesce(kept.count() // PARTITION_ROWS + 1)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have ``percent`` of their union in common."""

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keyed, sizes = [], []
            for name in ("shingles", "others"):
                data, at = flat_bytes(part.column(name))
                sizes.append(np.diff(at) // 8)
                owner = np.repeat(np.arange(part.num_rows, dtype=np.uint64), sizes[-1])
                keyed.append((mix(np.frombuffer(data.tobytes(), np.uint64) + mix(owner + np.uint64(1))), owner))
            common = np.isin(keyed[0][0], keyed[1][0], assume_unique=True)
            both = np.bincount(keyed[0][1][common].astype(np.int64), minlength=part.num_rows)
            near = pa.array(100 * both >= percent * (sizes[0] + sizes[1] - both))
            yield part.select(["a", "b"]).filter(near)

    others = sets.select(F.col("id").alias("b"), F.col("shingles").alias("others"))
    joined = pairs.join(sets.withColumnRenamed("id", "a"), "a").join(others, "b")
    return joined.select("a", "b", "shingles", "others").mapInArrow(compare, "a long, b long")


def _compare_in_buckets(members: DataFrame, classes: DataFrame, leaves: float) -> DataFrame:
    """Compare the members (``id``) of each ``band`` key with centres until all have left; see ``_likeness``.

    Centres are ``a``.  A member leaves as a centre, or when it is like one by ``leaves``.  The number of centres
    doubles each round, so a bucket of unlike documents takes few rounds.
    """
    compared, wanted = None, 1
    while True:
        centres = members.groupBy("band", F.pmod(F.xxhash64("id"), F.lit(wanted)).alias("turn")).agg(F.min("id").alias("a")).drop("turn")
        met = members.join(centres, "band").select("band", F.col("id").alias("b"), "a")
        found = stored(_likeness(met.filter("a <> b").select("a", "b").distinct(), classes))
        compared = found if compared is None else compared.union(found)
        near = found.filter(F.col("alike") >= leaves).select("a", "b")
        gone = met.join(near, ["a", "b"], "left_semi").unionByName(met.filter("a = b")).select("band", F.col("b").alias("id")).distinct()
        left = stored(members.join(gone, ["band", "id"], "left_anti"))
        members = left.join(left.groupBy("band").count().filter("count > 1").select("band"), "band")
        if members.isEmpty():
            return compared
        wanted *= 4


def _common(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every set of ``one`` with every set of ``two``."""
    sizes = [len(x) for x in (*one, *two)]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, count = np.unique(np.concatenate([*one, *two]), return_inverse=True, return_counts=True)
    kept = count[column] > 1
    column = (np.cumsum(count > 1) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[kept][order], column[order]
    total, width = np.zeros((len(one), len(two)), np.float32), 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, (start, start + width))
        held = np.zeros((len(sizes), width), np.float32)
        held[owner[i:j], column[i:j] - start] = 1
        total += held[: len(one)] @ held[len(one) :].T
    return total


def _links_around_centres(compared: DataFrame, labels: DataFrame, rows: DataFrame, words: int, percent: int, leaves: float) -> DataFrame:
    """Links (a, b) between groups whose members met one centre but not each other.

    If one of two near duplicates left a bucket through a centre, the other one is like that centre as well.  So
    the members around the centres of a group (``family``) that are not in this group are compared with all that left
    through one of them.
    """
    label = lambda name: labels.select(F.col("id").alias(name), F.col("label").alias(f"label_{name}"))
    labelled = compared.filter(F.col("alike") >= percent / 200 - SLACK).join(label("a"), "a", "left").join(label("b"), "b", "left")
    family, own = F.coalesce("label_a", "a"), F.coalesce("label_b", "b")
    around = labelled.select(family.alias("family"), F.col("b").alias("id"), own.alias("label"), (F.col("alike") >= leaves).alias("left"))
    around = around.groupBy("family", "id", "label").agg(F.max("left").alias("left")).withColumn("stray", F.col("family") != F.col("label"))
    around = stored(around)
    sizes = around.groupBy("family").agg(F.count_if("stray").alias("strays"), F.count_if("left").alias("leavers")).filter("strays > 0 AND leavers > 0")
    blocks = [F.ceil(F.col(name) / BLOCK).cast("int") for name in ("strays", "leavers")]
    placed = stored(around.join(sizes, "family"))
    # Every block of strays meets every block of leavers once.
    sides = []
    for k, side in enumerate(("stray", "left")):
        mine = F.pmod(F.xxhash64("id"), blocks[k]).cast("int")
        place = [mine, F.explode(F.sequence(F.lit(0), blocks[1 - k] - 1))]
        held = placed.filter(side).select("id", "label", "family", place[k].alias("x"), place[1 - k].alias("y"), F.lit(k).alias("side"))
        sides.append(held)
    meeting = sides[0].union(sides[1])

    def join_groups(table: pa.Table) -> pa.Table:
        side = table.column("side").to_numpy()
        ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        held = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        one, two = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if not len(one) or not len(two):
            return table.select(["id", "id"]).slice(0, 0).rename_columns(["a", "b"])
        size = np.fromiter(map(len, held), np.float64, len(held))
        both = _common([held[i] for i in one], [held[i] for i in two]).astype(np.float64)
        linked = (100 * both >= percent * (size[one][:, None] + size[two] - both)) & (labels[one][:, None] != labels[two])
        # One link is enough to join two groups.
        i, j = np.nonzero(linked)
        _, first = np.unique(np.stack([one[i], labels[two[j]]]), axis=1, return_index=True)
        return pa.table({"a": ids[one[i[first]]], "b": ids[two[j[first]]]})

    sets = _sets(rows.join(placed.select("id").distinct(), "id", "left_semi"), words)
    return meeting.join(sets, "id").groupBy("family", "x", "y").applyInArrow(join_groups, "a long, b long").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each document in ``links`` (a, b), the smallest id that its links reach: ``id`` and ``label``.

    Labels move along links and then jump to the label of the label, so long
    chains take few rounds.  Each round is checkpointed.
    """
    both = stored(links.union(links.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("label")))
    while True:
        heard = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("label").alias("heard"))
        nearer = labels.join(heard, F.col("id") == F.col("a")).select("id", F.col("label").alias("old"), F.least("label", "heard").alias("near"))
        jump = labels.select(F.col("id").alias("near"), F.col("label").alias("far"))
        moved = stored(nearer.join(jump, "near").select("id", "old", F.least("near", "far").alias("label")))
        labels = moved.select("id", "label")
        if moved.filter("label < old").isEmpty():
            return labels


def near_duplicate_groups(
    documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents connected by a similarity of ``percent`` or more between their sets of ``words``-word shingles.

    Returns ``id_column``, ``n_shingles`` and ``component_id``, the smallest id
    that links reach, itself included; one row for each input row.  A text without
    words is linked with nothing.  A null id counts as the smallest and comes back
    as null.  Other columns are not read.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    rows = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(ps.NO_ID)).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    signed = _signatures(rows, words).checkpoint()

    # Equal sets are one class; its smallest document stands for it.
    classes = signed.filter("n_shingles > 0").groupBy("one", "two", "n_shingles").agg(F.min(F.struct("id", "sketch")).alias("first"))
    classes = classes.select("one", "two", "n_shingles", "first.*").checkpoint()
    banded = _banded(classes)
    shared = banded.groupBy("band").count().filter("count > 1").select("band")
    # A near duplicate of a document that is like a centre by this much is like it by half the limit.
    leaves = 1 - percent / 200 + SLACK
    compared = _compare_in_buckets(stored(banded.join(shared, "band")), classes, leaves)

    likely = compared.filter(F.col("alike") >= percent / 100 - SLACK).select("a", "b").distinct()
    likely = stored(likely)
    wanted = likely.select("a").union(likely.select("b")).distinct().withColumnRenamed("a", "id")
    links = _linked(likely, _sets(rows.join(wanted, "id", "left_semi"), words), percent)
    links = stored(links)
    labels = smallest_reachable(links)
    more = _links_around_centres(compared, labels, rows, words, percent, leaves)
    more = stored(more)
    if not more.isEmpty():
        labels = smallest_reachable(links.union(more))

    named = classes.join(labels, "id", "left").select("one", "two", "n_shingles", F.coalesce("label", "id").alias("component_id"))
    found = signed.drop("sketch").join(named, ["one", "two", "n_shingles"], "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    null = lambda name: F.when(F.col(name) != ps.NO_ID, F.col(name))
    return found.select(null("id").alias(id_column), "n_shingles", null("component_id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles, and which document of each stays."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def first_of_each_group(documents: DataFrame) -> DataFrame:
    """Documents, with all their columns, without near duplicates of a document with a smaller id.

    Documents without an id stay.
    """
    groups = near_duplicate_groups(documents)
    repeats = groups.filter("NOT doc_id <=> component_id AND doc_id IS NOT NULL").select(F.col("doc_id").alias("repeat_id")).distinct()
    return documents.join(repeats, documents["doc_id"] == repeats["repeat_id"], "left_anti")
