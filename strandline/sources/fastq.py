"""FASTQ text scan: four-line records assembled across file splits.

A FASTQ record is four lines: ``@id``, bases, ``+``, quality.  ``@`` and ``+``
are also valid quality characters, so records cannot be found by looking for
markers.  Instead every line gets its line number in its file:

1. A first pass describes every file split by one row: its line count, its
   smallest ``monotonically_increasing_id()`` and its first and last three lines.
   A running sum over the splits of a file gives each split's first line number.
2. Each later scan turns ids into line numbers with three longs per split and joins
   the four lines of a record inside the task that reads them.
3. Records cut by a split boundary lie within the first and last three lines of
   their splits, so they are put together from the small table of step 1.

The text is thus read once for step 1 and once for each use of the records.  They
have the layout of a stored record table: ``(source_file, record_no, header, bases,
separator, quality)``, so the same validation and profile jobs run on both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strandline.session import ship_package

FIELDS = ["header", "bases", "separator", "quality"]

_SPLIT_SCHEMA = (
    "source_file string, _file string, _split bigint, _first_id bigint, _lines bigint, _edges array<struct<at:bigint,value:string>>"
)
_RECORD_SCHEMA = "source_file string, record_no bigint, piece bigint, header string, bases string, separator string, quality string"


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Row numbers at which any of the columns differs from the row before, with 0."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for c in columns:
        differs[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(differs)


def _codes(column) -> np.ndarray:
    """Equal numbers for equal strings of an Arrow column."""
    import pyarrow.compute as pc

    return np.asarray(pc.dictionary_encode(column, null_encoding="encode").indices)


def _describe_splits(batches: Iterator) -> Iterator:
    """One row per file split of a task: file, id of the first line, line count, first and last three lines."""
    import pyarrow as pa

    schema = pa.schema(
        [("source_file", pa.string()), ("_file", pa.string()), ("_split", pa.int64()), ("_first_id", pa.int64()),
         ("_lines", pa.int64()), ("_edges", pa.list_(pa.struct([("at", pa.int64()), ("value", pa.string())])))]
    )
    split = None
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = _changes(_codes(batch.column("_file")), batch.column("_split").to_numpy())
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows]):
            first = batch.slice(start, 1).to_pylist()[0]
            if split is None or (split["_file"], split["_split"]) != (first["_file"], first["_split"]):
                if split is not None:
                    yield pa.RecordBatch.from_pylist([split], schema)
                split = {k: first[k] for k in ("source_file", "_file", "_split")}
                split |= {"_first_id": first["_id"], "_lines": 0, "_edges": []}
            values = batch.column("value")
            for at in sorted({*range(start, min(end, start + 3)), *range(max(start, end - 3), end)}):
                split["_edges"].append({"at": split["_lines"] + at - start, "value": values[at].as_py()})
            split["_edges"] = split["_edges"][:3] + split["_edges"][3:][-3:]
            split["_lines"] += end - start
    if split is not None:
        yield pa.RecordBatch.from_pylist([split], schema)


def _join_lines(batches: Iterator) -> Iterator:
    """Records whose four lines lie in one file split; the lines of others are left out."""
    import pyarrow as pa

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
        if not table.num_rows:
            continue
        line, split = table["line_no"].to_numpy(), table["piece"].to_numpy()
        source = _codes(table["source_file"].combine_chunks())
        starts = np.flatnonzero(line[:-3] % 4 == 0)
        whole = np.ones(len(starts), bool)
        for k in (1, 2, 3):
            at = starts + k
            whole &= (line[at] == line[starts] + k) & (split[at] == split[starts]) & (source[at] == source[starts])
        starts = starts[whole]
        begun = np.flatnonzero(line[-3:] % 4 == 0)
        rest = table.slice(max(len(line) - 3, 0) + int(begun[-1])).to_batches()[0] if len(begun) else None
        if len(starts):
            head = table.select(["source_file", "piece"]).take(pa.array(starts))
            columns = [head["source_file"], pa.array(line[starts] // 4), head["piece"]]
            columns += [table["value"].take(pa.array(starts + k)) for k in range(4)]
            yield from pa.table(columns, names=["source_file", "record_no", "piece", *FIELDS]).to_batches()


@dataclass(frozen=True)
class FastqText:
    """FASTQ files whose lines are numbered.

    ``lines`` holds ``source_file, line_no, piece, value``, where ``piece`` is the start of
    the file split; ``splits`` has one row per file split.
    """

    lines: DataFrame
    splits: DataFrame

    def files(self) -> DataFrame:
        """``source_file`` of every input with at least one line."""
        return self.splits.select("source_file").distinct()

    def records(self, with_piece: bool = False) -> DataFrame:
        """Raw four-line records.  One cut short by the end of its file has NULL in its missing fields.

        With ``with_piece`` a ``piece`` column gives the start of the split that holds the
        record's first line, so the input is cut at record starts.
        """
        whole = self.lines.mapInArrow(_join_lines, _RECORD_SCHEMA)
        edges = self.splits.select("*", F.explode("_edges").alias("_edge")).withColumn("_line", F.col("_first_line") + F.col("_edge.at"))
        start = F.col("_line") - F.col("_line") % 4
        cut = edges.filter((start < F.col("_first_line")) | (start + 4 > F.col("_first_line") + F.col("_lines")))
        field = F.col("_line") % 4
        joined = cut.groupBy("source_file", F.expr("_line div 4").alias("record_no")).agg(
            F.min(F.when(field == 0, F.col("_split"))).alias("piece"),
            *[F.max(F.when(field == k, F.col("_edge.value"))).alias(name) for k, name in enumerate(FIELDS)],
        )
        records = whole.unionByName(joined)
        return records if with_piece else records.drop("piece")


def open_fastq(spark: SparkSession, paths: str | list[str], source: Column | None = None, **options: str) -> FastqText:
    """Number the lines of plain or compressed FASTQ files (compressed ones are one split each).

    ``source`` optionally names each record's file from a column of the scan, for instance the
    partition column of a folder-per-sample layout; by default it is the file path.  Files of one
    source count as one, in the order of their paths, each starting with a new record.
    """
    ship_package(spark)
    tagged = spark.read.options(**options).text(paths).select(
        (F.col("_metadata.file_path") if source is None else source).cast("string").alias("source_file"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    in_file = Window.partitionBy("source_file", "_file").orderBy("_split")
    before = Window.partitionBy("source_file").orderBy("_file", "_split").rowsBetween(Window.unboundedPreceding, -1)
    # The last split of a file is counted up to a whole record, so that the next file starts with a new one.
    missing = F.when(F.lead("_split").over(in_file).isNull(), F.pmod(-F.sum("_lines").over(in_file), F.lit(4))).otherwise(0)
    splits = (
        tagged.mapInArrow(_describe_splits, _SPLIT_SCHEMA)
        .withColumn("_missing", missing)
        .withColumn("_first_line", F.coalesce(F.sum(F.col("_lines") + F.col("_missing")).over(before), F.lit(0)))
        .cache()
    )
    splits.count()
    # Three longs per split: 18 MB for 100 TB in splits of 128 MB.
    offsets = splits.select(F.xxhash64("_file").alias("_key"), "_split", (F.col("_first_line") - F.col("_first_id")).alias("_offset"))
    numbered = tagged.withColumn("_key", F.xxhash64("_file")).join(F.broadcast(offsets), ["_key", "_split"])
    lines = numbered.select("source_file", (F.col("_id") + F.col("_offset")).alias("line_no"), F.col("_split").alias("piece"), "value")
    return FastqText(lines, splits)


def read_fastq_records(
    spark: SparkSession, paths: str | list[str], source: Column | None = None, with_piece: bool = False, **options: str
) -> DataFrame:
    """Raw four-line records of FASTQ files, one row per record, not yet validated (see :func:`open_fastq`)."""
    return open_fastq(spark, paths, source, **options).records(with_piece)
