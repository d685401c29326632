"""Read validation and per-position Phred quality profiles.

Input is a record table ``(source_file, record_no, header, bases, separator,
quality)`` as stored or as assembled from FASTQ text by
:mod:`strandline.sources.fastq`.  Every job here is a lazy DataFrame:

* validation is a per-row column expression, so it runs inside the scan stage;
* repeated copies of a record are removed with a hash aggregate on
  ``(source_file, record_no, quality)`` before the per-position work;
* profiles are built from mergeable partials ``(score_sum, score_count)`` so
  that the final shuffle carries one row per file, position and task.  The
  partials of each Arrow batch are counted with NumPy straight from the bytes
  of the quality strings (valid quality lines are ASCII), instead of producing
  one row per base; Spark shuffles and adds the partials.
"""

from __future__ import annotations

from functools import reduce

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from strandline.session import ship_package

# Characters stripped from the end of every FASTQ field before any check.
TRAILING_WHITESPACE = " \t\r\n"
# Phred+33: a quality character's score is its code minus this offset.
PHRED_OFFSET = 33
# Highest score of a printable quality character ('~').
MAX_PHRED = 93
# Scores summed at once in a task; this bounds its memory whatever the length of the reads.
BATCH_SCORES = 4_000_000
# Validation rules in the order they are checked; the first failing one is reported.
RULES = ["header", "separator", "missing_quality", "empty_quality", "length_mismatch", "bad_character"]


def strip_field(c: Column) -> Column:
    """Remove trailing carriage returns, line feeds, spaces and tabs."""
    return F.rtrim(c, F.lit(TRAILING_WHITESPACE))


def _starts_with(c: Column, prefix: str) -> Column:
    return F.coalesce(c.startswith(prefix), F.lit(False))


def failed_rule(header: Column, bases: Column, separator: Column, quality: Column) -> Column:
    """Name of the first rule a record breaks, or NULL for a valid record.

    Arguments are the stripped fields.  Quality characters must lie in
    ``'!'..'~'`` (codes 33 to 126) and the quality must be as long as the bases.
    """
    return (
        F.when(~_starts_with(header, "@"), F.lit("header"))
        .when(~_starts_with(separator, "+"), F.lit("separator"))
        .when(quality.isNull(), F.lit("missing_quality"))
        .when(quality == "", F.lit("empty_quality"))
        .when(bases.isNull() | (F.length(quality) != F.length(bases)), F.lit("length_mismatch"))
        .when(~quality.rlike(r"^[!-~]+\z"), F.lit("bad_character"))
    )


def passes_rules(header: Column, bases: Column, separator: Column, quality: Column) -> Column:
    """True exactly when :func:`failed_rule` is NULL: a plain conjunction for filters."""
    return (
        _starts_with(header, "@")
        & _starts_with(separator, "+")
        & quality.isNotNull()
        & (quality != "")
        & bases.isNotNull()
        & (F.length(quality) == F.length(bases))
        & quality.rlike(r"^[!-~]+\z")
    )


def stripped_records(records: DataFrame, extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Record key, ``extra`` columns and the four fields with trailing whitespace removed."""
    return records.select(
        "source_file",
        "record_no",
        *extra,
        strip_field(F.col("header")).alias("header"),
        strip_field(F.col("bases")).alias("bases"),
        strip_field(F.col("separator")).alias("separator"),
        strip_field(F.col("quality")).alias("quality"),
    )


def passing_records(records: DataFrame, extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Stripped records that pass every rule."""
    stripped = stripped_records(records, extra)
    return stripped.filter(passes_rules(F.col("header"), F.col("bases"), F.col("separator"), F.col("quality")))


def checked_records(records: DataFrame) -> DataFrame:
    """Stripped fields plus ``reason``, the first failed rule (NULL when valid)."""
    stripped = stripped_records(records)
    return stripped.withColumn(
        "reason", failed_rule(F.col("header"), F.col("bases"), F.col("separator"), F.col("quality"))
    )


def valid_records(records: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per valid record: ``source_file, record_no, read_id, bases, quality``.

    ``read_id`` is the header without ``@`` up to the first space or tab.  With
    ``distinct`` (the default) stored copies of a record count once; text read
    by :func:`strandline.sources.fastq.read_fastq_records` has no copies and can
    pass ``distinct=False`` to skip that shuffle.
    """
    valid = passing_records(records)
    out = valid.select(
        "source_file",
        "record_no",
        read_id(F.col("header")).alias("read_id"),
        "bases",
        "quality",
    )
    return out.distinct() if distinct else out


def valid_quality(records: DataFrame, distinct: bool = True) -> DataFrame:
    """The narrow input of the profile jobs: ``source_file, record_no, quality`` of valid records.

    Only the columns the profiles need cross the de-duplicating shuffle.
    """
    out = passing_records(records).select("source_file", "record_no", "quality")
    return out.distinct() if distinct else out


def quarantined_records(records: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per distinct failing record: ``source_file, record_no, reason``."""
    bad = checked_records(records).filter(F.col("reason").isNotNull()).select("source_file", "record_no", "reason")
    return bad.distinct() if distinct else bad


def phred_scores(valid: DataFrame) -> DataFrame:
    """One row per record and quality character: ``position`` (0-based) and ``score``.

    Key columns of the input (``source_file``, ``record_no`` and any others
    except the sequence fields) are kept.
    The score is the character code minus 33 for every file; no other
    encoding is guessed.
    """
    keep = [c for c in valid.columns if c not in ("quality", "read_id", "bases")]
    chars = valid.select(*keep, F.posexplode(F.split("quality", "")).alias("position", "ch"))
    return chars.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        (F.ascii("ch") - F.lit(PHRED_OFFSET)).cast("int").alias("score"),
    )


def _string_offsets(column) -> np.ndarray:
    """Byte offsets of the n + 1 row borders of an Arrow string column."""
    import pyarrow as pa

    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)


def _short_batches(batches: Iterator, column: int) -> Iterator:
    """Cut Arrow batches so that each piece holds about ``BATCH_SCORES`` characters of a column, or one longer row."""
    for batch in batches:
        start = 0
        offsets = _string_offsets(batch.column(column)) if batch.num_rows else None
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + BATCH_SCORES, side="right")) - 1
            end = max(end, start + 1)
            yield batch.slice(start, end - start)
            start = end


def _position_sums(batches: Iterator, keys: list[str]) -> Iterator:
    """Per Arrow batch: sum, count and non-zero count of scores per key group and position."""
    import pyarrow as pa
    import pyarrow.compute as pc

    for batch in _short_batches(batches, len(keys)):
        quality = batch.column(len(keys))
        encoded = [pc.dictionary_encode(batch.column(i), null_encoding="encode") for i in range(len(keys))]
        codes = np.stack([np.asarray(e.indices, dtype=np.int64) for e in encoded], axis=1)
        groups, group_of_row = np.unique(codes, axis=0, return_inverse=True)
        group_of_row = group_of_row.reshape(-1)
        offsets = _string_offsets(quality)
        lengths = np.diff(offsets)
        if lengths.sum() == 0:
            continue
        data = np.frombuffer(quality.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]].astype(np.int64) - PHRED_OFFSET
        # Each group has as many cells as its own longest read.
        longest = np.zeros(len(groups), np.int64)
        np.maximum.at(longest, group_of_row, lengths)
        first_cell = np.cumsum(longest) - longest
        cell = np.arange(len(data)) + np.repeat(first_cell[group_of_row] - (offsets[:-1] - offsets[0]), lengths)
        sums = np.bincount(cell, weights=data)
        counts = np.bincount(cell)
        nonzero = np.bincount(cell, weights=(data != 0))
        group_ids = np.repeat(np.arange(len(groups)), longest)
        columns = [encoded[k].dictionary.take(pa.array(groups[group_ids, k])) for k in range(len(keys))]
        columns += [
            pa.array((np.arange(len(counts)) - first_cell[group_ids]).astype(np.int32)),
            pa.array(np.rint(sums).astype(np.int64)),
            pa.array(counts.astype(np.int64)),
            pa.array(np.rint(nonzero).astype(np.int64)),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=[*keys, "position", "score_sum", "score_count", "nonzero_count"])


def position_sums(valid: DataFrame, keys: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Per-batch partial sums: ``*keys, position, score_sum, score_count, nonzero_count``.

    Rows of the same key and position from different batches are not yet added.
    """
    ship_package(valid.sparkSession)
    key_fields = [valid.schema[k] for k in keys]
    schema = StructType(
        [StructField(f.name, f.dataType, True) for f in key_fields]
        + [
            StructField("position", IntegerType(), False),
            StructField("score_sum", LongType(), False),
            StructField("score_count", LongType(), False),
            StructField("nonzero_count", LongType(), False),
        ]
    )
    names = list(keys)
    return valid.select(*keys, "quality").mapInArrow(lambda it: _position_sums(it, names), schema)


def quality_partials(valid: DataFrame, keys: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Mergeable partial profile: ``score_sum`` and ``score_count`` per key and position.

    A read shorter than a position adds nothing there; score 0 counts.  Partials
    of disjoint record sets add up column by column.
    """
    return position_sums(valid, keys).groupBy(*keys, "position").agg(
        F.sum("score_sum").cast("long").alias("score_sum"),
        F.sum("score_count").cast("long").alias("score_count"),
    )


def merge_quality_partials(partials: DataFrame | list[DataFrame], keys: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Add partial profiles of any lengths and divide total sum by total count."""
    if isinstance(partials, list):
        partials = reduce(lambda a, b: a.unionByName(b), partials)
    totals = partials.groupBy(*keys, "position").agg(
        F.sum("score_sum").cast("long").alias("score_sum"),
        F.sum("score_count").cast("long").alias("score_count"),
    )
    return totals.withColumn("mean_phred", F.try_divide(F.col("score_sum").cast("double"), F.col("score_count")))


def quality_profile(valid: DataFrame) -> DataFrame:
    """Mean Phred score per 0-based position for each file: ``source_file, position, mean_phred``."""
    partials = quality_partials(valid)
    return partials.select(
        "source_file", "position", (F.col("score_sum").cast("double") / F.col("score_count")).alias("mean_phred")
    )


def nonzero_partials(valid: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Pooled partials per position: ``score_sum`` and ``nonzero_count`` (scores above 0).

    ``keys`` keeps pieces of the input apart, for instance one partial per split.
    """
    if not keys:
        pooled = valid.select(F.lit(0).alias("_all"), "quality")
        sums = position_sums(pooled, ("_all",))
    else:
        sums = position_sums(valid, keys)
    return sums.groupBy(*keys, "position").agg(
        F.sum("score_sum").cast("long").alias("score_sum"),
        F.sum("nonzero_count").cast("long").alias("nonzero_count"),
    )


def merge_nonzero_partials(partials: DataFrame) -> DataFrame:
    """Combine pooled partials from any number of pieces into the non-zero mean."""
    totals = partials.groupBy("position").agg(
        F.sum("score_sum").alias("score_sum"), F.sum("nonzero_count").alias("nonzero_count")
    )
    return totals.select(
        "position",
        F.try_divide(F.col("score_sum").cast("double"), F.col("nonzero_count")).alias("mean_phred_nonzero"),
    )


def quality_profile_nonzero(valid: DataFrame) -> DataFrame:
    """Pooled mean per position over all files, with score 0 left out of the count.

    NULL where every score at a position is 0.
    """
    return merge_nonzero_partials(nonzero_partials(valid))


def _read_mean_bins(batches: Iterator) -> Iterator:
    """Per Arrow batch: reads per file and integer mean-quality bin."""
    import pyarrow as pa
    import pyarrow.compute as pc

    for batch in batches:
        if batch.num_rows == 0:
            continue
        quality = batch.column(1)
        encoded = pc.dictionary_encode(batch.column(0), null_encoding="encode")
        files = np.asarray(encoded.indices, dtype=np.int64)
        offsets = _string_offsets(quality)
        lengths = np.diff(offsets)
        keep = lengths > 0
        data = np.frombuffer(quality.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]].astype(np.int64)
        sums = np.add.reduceat(data, offsets[:-1][keep] - offsets[0]) - PHRED_OFFSET * lengths[keep]
        bins = sums // lengths[keep]
        cell = files[keep] * (MAX_PHRED + 1) + bins
        counts = np.bincount(cell, minlength=len(encoded.dictionary) * (MAX_PHRED + 1))
        hit = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_arrays(
            [
                encoded.dictionary.take(pa.array(hit // (MAX_PHRED + 1))),
                pa.array((hit % (MAX_PHRED + 1)).astype(np.int32)),
                pa.array(counts[hit].astype(np.int64)),
            ],
            names=["source_file", "mean_quality", "reads"],
        )


def read_quality_distribution(valid: DataFrame) -> DataFrame:
    """How many reads of each file have each whole-number mean Phred score.

    A read's bin is ``floor(sum of scores / read length)``.  Counted per
    Arrow batch and added by Spark, so only one row per file, bin and task
    crosses the shuffle.
    """
    ship_package(valid.sparkSession)
    schema = StructType(
        [
            StructField("source_file", valid.schema["source_file"].dataType, True),
            StructField("mean_quality", IntegerType(), False),
            StructField("reads", LongType(), False),
        ]
    )
    partial = valid.select("source_file", "quality").mapInArrow(_read_mean_bins, schema)
    return partial.groupBy("source_file", "mean_quality").agg(F.sum("reads").cast("long").alias("reads"))


def read_id(header: Column) -> Column:
    """The read id of a stripped header: after ``@``, up to the first space or tab."""
    return F.regexp_extract(header, "^@([^ \\t]*)", 1)


def flowcell_and_lane(read_id_col: Column) -> tuple[Column, Column]:
    """Flow cell and lane of a read id ending in ``:flowcell:lane:tile:x:y``; NULL for other ids."""
    parts = F.split(read_id_col, ":")
    return F.try_element_at(parts, F.lit(-5)), F.try_element_at(parts, F.lit(-4))


def quality_profile_by_lane(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Mean Phred score per position for each flow cell and lane: ``flowcell, lane, position, mean_phred``.

    A lane failing inside a pooled file shows here even when the file's own
    profile looks healthy.  Valid, distinct records only.
    """
    valid = passing_records(records)
    flowcell, lane = flowcell_and_lane(read_id(F.col("header")))
    narrow = valid.select("source_file", "record_no", flowcell.alias("flowcell"), lane.alias("lane"), "quality")
    narrow = narrow.distinct() if distinct else narrow
    sums = position_sums(narrow, ("flowcell", "lane")).groupBy("flowcell", "lane", "position").agg(
        F.sum("score_sum").alias("score_sum"), F.sum("score_count").alias("score_count")
    )
    return sums.select("flowcell", "lane", "position", (F.col("score_sum") / F.col("score_count")).alias("mean_phred"))
