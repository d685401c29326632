"""Fingerprints whose likeness follows edit distance.

A walk reads a text from its start.  At every step it notes the character it
stands on, then stays or moves on by a random bit that depends only on the step
and the character.  All texts share these bits, so after an insertion or
deletion two walks soon fall into step again, and the noted sequences differ in
few places (an embedding of edit distance into Hamming distance).

A fingerprint keeps the characters noted at fixed sample steps, equally many in
each doubling of the step number, up to the end of the text whatever its length.
Likeness is the share of equal samples, each weighted by the steps it stands for.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from strandline.llm.texts import mix, slices
from strandline.session import ship_package

#: Samples in each doubling of the step number; also the steps that are all sampled at the start.
SAMPLES = 32
ALPHABET = np.frombuffer(b".ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+-", np.uint8)
_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[ALPHABET] = np.arange(len(ALPHABET))

_PERIOD = 4096
_MOVES = (mix(np.arange(_PERIOD * 256, dtype=np.uint64)) >> np.uint64(40) & np.uint64(1)).astype(np.uint8).reshape(_PERIOD, 256)
_MOVES[:, 0] = 0  # 0 marks the end of a text

#: Bands of a doubling and samples in each, for the candidate search.
BANDS, BAND_SAMPLES = 8, 4

SLICE_BYTES = 16 << 20


def sample_steps(doublings: int) -> np.ndarray:
    """Sampled step numbers: the first SAMPLES steps, then SAMPLES in each doubling, ascending."""
    steps = [np.arange(SAMPLES, dtype=np.int64)]
    for k in range(doublings):
        width = SAMPLES << k
        cell = np.arange(SAMPLES, dtype=np.uint64)
        inside = mix(cell + np.uint64(1000 * (k + 1))) % np.uint64(width // SAMPLES)
        steps.append(width + np.arange(SAMPLES) * (width // SAMPLES) + inside.astype(np.int64))
    return np.concatenate(steps)


def weights(samples: int) -> np.ndarray:
    """Steps that each sample stands for."""
    return np.maximum(1.0, 2.0 ** (np.arange(samples) // SAMPLES - 1))


def _codes(text: str) -> np.ndarray:
    """Characters folded to 1..255, then the end mark."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    folded = np.zeros(len(points) + 1, np.uint8)
    folded[:-1] = (points ^ (points >> np.uint32(7))) % np.uint32(255) + np.uint32(1)
    return folded


def embed(texts: list[str]) -> np.ndarray:
    """Sampled symbols of each text's walk; 0 after its end.  All walks advance together."""
    parts = [_codes(text) for text in texts]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    codes = np.concatenate(parts) if parts else np.zeros(0, np.uint8)
    at = np.cumsum(lengths) - lengths
    lanes = np.flatnonzero(lengths > 1)
    at = at[lanes]
    columns: list[np.ndarray] = []
    doublings, steps, column = 0, sample_steps(0), 0
    for step in count():
        if step % 256 == 0:
            going = codes[at] != 0
            if not going.all():
                at, lanes = at[going], lanes[going]
            if not len(at):
                break
        here = codes[at]
        if column == len(steps):
            doublings += 1
            steps = sample_steps(doublings)
        if step == steps[column]:
            noted = np.zeros(len(texts), np.uint8)
            noted[lanes] = np.where(here, here % np.uint8(64) + np.uint8(1), 0)
            columns.append(noted)
            column += 1
        at += _MOVES[step % _PERIOD][here]
    return np.stack(columns, axis=1) if columns else np.zeros((len(texts), 0), np.uint8)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """0 to 1 for each pair of rows; two empty texts are alike."""
    width = weights(one.shape[1])
    either = ((one > 0) | (other > 0)) @ width
    same = ((one == other) & (one > 0)) @ width
    return np.where(either > 0, same / np.maximum(either, 1), 1.0)


def to_strings(symbols: np.ndarray) -> list[str]:
    return [row.tobytes().decode().rstrip(".") for row in ALPHABET[symbols]]


def to_symbols(fingerprints: list[str], width: int | None = None) -> np.ndarray:
    width = max(map(len, fingerprints), default=0) if width is None else width
    joined = "".join(x.ljust(width, ".") for x in fingerprints).encode()
    return _SYMBOL[np.frombuffer(joined, np.uint8)].reshape(len(fingerprints), width)


def fingerprint_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint of every whole text: ``id_column`` and ``fingerprint``, one row for each input row.

    Null and empty texts have an empty fingerprint.  Other columns are not read.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("key"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def fingerprints(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts, "text", SLICE_BYTES):
            found = to_strings(embed(part.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(found, pa.string())], ["key", "fingerprint"])

    return rows.mapInArrow(fingerprints, rows.select("key").schema.add("fingerprint", StringType())).withColumnRenamed("key", id_column)


def band_keys(fingerprint: Column) -> Column:
    """Bit-sampled band keys from the last two complete doublings of a walk.

    Texts of similar length end in the same or in neighbouring doublings, so they
    share at least one of the two.  Short fingerprints are a key by themselves.
    """
    full = F.floor(F.length(fingerprint) / SAMPLES)
    keys = []
    for back in (1, 2):
        for band in range(BANDS):
            # Every BANDS-th sample of the doubling, starting at the band's number.
            picked = F.concat(*[F.substring(fingerprint, (full - back) * SAMPLES + band + BANDS * i + 1, F.lit(1)) for i in range(BAND_SAMPLES)])
            keys.append(F.when(full >= back, F.concat_ws(":", full - back, F.lit(band), picked)))
    return F.array_append(F.array_compact(F.array(*keys)), F.when(full < 2, F.concat(F.lit("short:"), fingerprint)).otherwise(F.lit(None)))


def near_twins(fingerprints: DataFrame, least: float = 0.8, id_column: str = "doc_id") -> DataFrame:
    """For each document, the likest one among the first documents of its bands.

    Candidates form stars: each document meets only the smallest id of a band, so
    a band of any size gives one pair a member.  Returns ``id_column``,
    ``twin_id`` and ``likeness`` for pairs of at least ``least``; documents with a
    null id or an empty text have no twin.
    """
    rows = fingerprints.select(F.col(id_column).alias("id"), "fingerprint").filter("id IS NOT NULL AND fingerprint <> ''")
    banded = rows.select("id", F.explode(band_keys(F.col("fingerprint"))).alias("band")).filter("band IS NOT NULL")
    first = banded.groupBy("band").agg(F.min("id").alias("twin_id"), F.count("*").alias("n")).filter("n > 1")
    pairs = banded.join(first, "band").filter("id <> twin_id").select("id", "twin_id").distinct()
    both = pairs.join(rows, "id").join(rows.select(F.col("id").alias("twin_id"), F.col("fingerprint").alias("twin")), "twin_id")

    def verify(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                one, other = part.column("fingerprint").to_pylist(), part.column("twin").to_pylist()
                width = max(map(len, one + other))
                alike = pa.array(likeness(to_symbols(one, width), to_symbols(other, width)))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("twin_id"), alike], ["id", "twin_id", "likeness"])

    verified = both.mapInArrow(verify, both.select("id", "twin_id").schema.add("likeness", DoubleType())).filter(F.col("likeness") >= least)
    best = verified.groupBy("id").agg(F.max_by(F.struct("twin_id", "likeness"), F.struct("likeness", -F.col("twin_id"))).alias("best"))
    return best.select(F.col("id").alias(id_column), "best.twin_id", "best.likeness")


def _place(value: Column, cuts: list[int]) -> Column:
    """How many cuts lie below a value, found in two steps so that many cuts stay cheap."""
    if not cuts:
        return F.lit(0)
    stride = int(len(cuts) ** 0.5) + 1
    blocks = [cuts[i : i + stride] for i in range(0, len(cuts), stride)]
    block = F.size(F.filter(F.lit([b[-1] for b in blocks]), lambda cut: cut < value))
    inside = F.size(F.filter(F.get(F.lit(blocks), block), lambda cut: cut < value))
    return block * stride + F.when(block < len(blocks), inside).otherwise(0)


def with_next_text(documents: DataFrame, parts: int) -> DataFrame:
    """Documents dealt into ``parts`` runs of ascending ids, each run ending in a copy of the next run's first row.

    Columns ``id``, ``text`` and ``copy``, sorted within partitions; null ids come
    first.  The last run ends in a copy of the very first document.  Only the
    cuts and first ids, one a run, reach the Spark driver.
    """
    place = F.coalesce("doc_id", F.lit(-(2**63)))
    rows = documents.select(place.alias("place"), F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    shares = [i / parts for i in range(1, parts)]
    cuts = rows.agg(F.percentile_approx("place", shares, 100 * parts)).first()[0] if shares else None
    rows = rows.withColumn("part", _place(F.col("place"), sorted(set(cuts or []))))
    firsts = sorted((r["part"], r["place"]) for r in rows.groupBy("part").agg(F.min("place").alias("place")).collect())
    copies = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    copies = documents.sparkSession.createDataFrame(copies, "place long, copy_part int")
    homes = F.array_compact(F.array(F.struct("part", F.lit(False).alias("copy")), F.when(F.col("copy_part").isNotNull(), F.struct(F.col("copy_part").alias("part"), F.lit(True).alias("copy")))))
    dealt = rows.join(F.broadcast(copies), "place", "left").withColumn("home", F.explode(homes)).select("id", "place", "text", "home.*")
    return dealt.repartition(parts, "part").sortWithinPartitions("part", "copy", "place", F.xxhash64("text")).select("id", "text", "copy")


def edited_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, of an edited copy, and how like they and the next document are.

    The edited copy has its last quarter replaced by the start of the next
    document in order of ``doc_id``; after the last comes the first.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    ship_package(spark)
    rows = with_next_text(documents, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for part in slices(parts, "text", SLICE_BYTES):
            held += zip(*(part.column(name).to_pylist() for name in ("id", "text", "copy")), strict=True)
            texts = [text for _, text, _ in held]
            here = [i for i, (_, _, copy) in enumerate(held[:-1]) if not copy]
            edited = [texts[i][: len(texts[i]) - len(texts[i]) // 4] + texts[i + 1][: len(texts[i]) // 4] for i in here]
            symbols = embed(texts + edited)
            own, changed = symbols[: len(texts)], symbols[len(texts) :]
            at = np.array(here, np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([held[i][0] for i in here], pa.int64()),
                "n_chars": pa.array([len(texts[i]) for i in here], pa.int64()),
                "edited_sha256": pa.array([sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                "fingerprint": pa.array(to_strings(own[at]), pa.string()),
                "edited_fingerprint": pa.array(to_strings(changed), pa.string()),
                "near_edited": pa.array(likeness(own[at], changed)),
                "near_next": pa.array(likeness(own[at], own[at + 1])),
            })
            held = held[-1:]

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return rows.mapInArrow(compare, schema)
