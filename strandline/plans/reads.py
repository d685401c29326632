"""Jobs on whole reads: run summaries, quality trimming and matching of paired-end files.

Each job takes a folder of Parquet tables; the SQL at the end states what they return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strandline.operators import quality as q
from strandline.operators.overlaps import merge_overlapping
from strandline.plans.quality import VALID_RECORDS_SQL
from strandline.session import read_table, scratch_path
from strandline.sinks.fastq import write_fastq


def _count_of(letters: str, text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, letters, ""))


def sequencing_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per FASTQ file with read counts, lengths, base composition and score range.

    Reads become a few numbers before copies are removed, so no sequence is shuffled.
    """
    records = q.checked_records(read_table(spark, tables_dir, "fastq_records"))
    scores = F.split("quality", "")
    measures = {
        "length": F.length("bases"),
        "gc": _count_of("GCgc", F.col("bases")),
        "acgt": _count_of("ACGTacgt", F.col("bases")),
        "n": _count_of("Nn", F.col("bases")),
        "low": F.ascii(F.array_min(scores)) - q.PHRED_OFFSET,
        "high": F.ascii(F.array_max(scores)) - q.PHRED_OFFSET,
        "q30": _count_of("".join(map(chr, range(q.PHRED_OFFSET + 30, 127))), F.col("quality")),
    }
    valid = F.col("reason").isNull()
    reads = records.select(
        "source_file", "record_no", valid.alias("valid"), *[F.when(valid, m).alias(name) for name, m in measures.items()]
    ).distinct()
    return reads.groupBy("source_file").agg(
        F.count_if("valid").alias("valid_reads"),
        F.count_if(~F.col("valid")).alias("invalid_reads"),
        F.sum("length").alias("total_bases"),
        F.min("length").alias("min_length"),
        F.avg("length").alias("mean_length"),
        F.max("length").alias("max_length"),
        F.try_divide(F.sum("gc"), F.sum("acgt")).alias("gc_share"),
        F.try_divide(F.sum("n"), F.sum("length")).alias("n_share"),
        F.min("low").alias("min_score"),
        F.max("high").alias("max_score"),
        F.try_divide(F.sum("q30"), F.sum("length")).alias("q30_share"),
    )


def trimmed_records(records: DataFrame, min_score: int = 20, min_length: int = 36) -> DataFrame:
    """Valid, distinct records cut after their last base of at least ``min_score``; reads left shorter than ``min_length`` go."""
    low = "".join(map(chr, range(q.PHRED_OFFSET, q.PHRED_OFFSET + min_score)))
    valid = q.passing_records(records).withColumn("quality", F.rtrim("quality", F.lit(low)))
    kept = valid.filter(F.length("quality") >= min_length)
    return kept.withColumn("bases", F.left("bases", F.length("quality"))).distinct()


def trim_fastq(
    spark: SparkSession, tables_dir: str, min_score: int = 20, min_length: int = 36, output_dir: str | None = None
) -> DataFrame:
    """Trim all reads, write one FASTQ output per input file below ``output_dir`` and return the reads.

    The reads are trimmed again when the result is used, which costs less than keeping a second copy.
    """
    trimmed = trimmed_records(read_table(spark, tables_dir, "fastq_records"), min_score, min_length)
    write_fastq(trimmed, output_dir or scratch_path(spark, "trimmed"))
    return trimmed.select("source_file", "record_no", q.read_id(F.col("header")).alias("read_id"), "bases", "quality")


_MATE_FILE = r"^(?s)(.*)_R([12])\.fastq\z"


def read_pairs(records: DataFrame, payload: tuple[str, ...] = ()) -> DataFrame:
    """Reads of both files of every library, side by side.

    Columns: ``library, read_id, occurrence, r1, r2``; ``r1`` and ``r2`` are structs of
    ``record_no`` and the ``payload`` fields, NULL where the file has no such read.  Numbering and
    pairing share one shuffle by library and read id, so a large library spreads over all tasks.
    """
    reads = q.passing_records(records).select(
        F.regexp_extract("source_file", _MATE_FILE, 1).alias("library"),
        F.regexp_extract("source_file", _MATE_FILE, 2).alias("mate"),
        F.regexp_replace(q.read_id(F.col("header")), r"/[12]\z", "").alias("read_id"),
        "record_no",
        *payload,
    )
    reads = reads.filter("mate <> ''").repartition("library", "read_id").distinct()
    nth = F.row_number().over(Window.partitionBy("library", "read_id", "mate").orderBy("record_no"))
    read = F.struct("record_no", *payload)
    return reads.withColumn("occurrence", nth.cast("long")).groupBy("library", "read_id", "occurrence").agg(
        F.max(F.when(F.col("mate") == "1", read)).alias("r1"), F.max(F.when(F.col("mate") == "2", read)).alias("r2")
    )


def repair_read_pairs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Match the two files of each paired-end library by read id and write them back in step.

    Below ``output_dir``, ``reads`` holds for every library ``<library>_R1.fastq`` and
    ``<library>_R2.fastq`` with mates at the same position, and reads without a mate in
    ``<library>_R1.unpaired.fastq`` and ``<library>_R2.unpaired.fastq``; ``invalid`` holds invalid
    records with their reason.  Returns the record numbers of all pairs and single reads.
    """
    output_dir = output_dir or scratch_path(spark, "repaired")
    records = read_table(spark, tables_dir, "paired_reads").filter(F.col("source_file").rlike(_MATE_FILE))
    q.quarantined_records(records).write.mode("errorifexists").parquet(f"{output_dir}/invalid")
    fields = ("header", "bases", "separator", "quality")
    ending = F.when(F.col("r1").isNotNull() & F.col("r2").isNotNull(), ".fastq").otherwise(".unpaired.fastq")
    # Both files follow the order of the first one.
    place = F.coalesce("r1.record_no", "r2.record_no")
    sides = F.array(*[F.struct(F.lit(f"_R{k}").alias("mate"), F.col(f"r{k}").alias("read")) for k in (1, 2)])
    written = read_pairs(records, fields).select("library", ending.alias("ending"), place.alias("record_no"), F.inline(sides))
    write_fastq(
        written.filter("read IS NOT NULL").select(F.concat("library", "mate", "ending").alias("source_file"), "record_no", *[f"read.{f}" for f in fields]),
        f"{output_dir}/reads",
    )
    return read_pairs(records).select(
        "library", "read_id", "occurrence", F.col("r1.record_no").alias("r1_record_no"), F.col("r2.record_no").alias("r2_record_no")
    )


def merge_read_pairs(
    spark: SparkSession, tables_dir: str, min_overlap: int = 20, max_differences: float = 0.1, output_dir: str | None = None
) -> DataFrame:
    """Join the two reads of each fragment where they overlap.

    Below ``output_dir``, ``reads`` holds for every library ``<library>.merged.fastq`` and, with mates at the
    same position, the pairs that do not overlap in ``<library>_R1.unmerged.fastq`` and ``_R2.unmerged.fastq``.
    Returns all pairs, as written to ``pairs``.
    """
    output_dir = output_dir or scratch_path(spark, "merged")
    fields = ("header", "bases", "separator", "quality")
    pairs = read_pairs(read_table(spark, tables_dir, "paired_reads"), fields).filter("r1 IS NOT NULL AND r2 IS NOT NULL")
    merged = merge_overlapping(pairs, min_overlap, max_differences)
    merged.write.mode("errorifexists").parquet(f"{output_dir}/pairs")
    merged = spark.read.parquet(f"{output_dir}/pairs")

    whole = F.struct(F.lit(".merged").alias("name"), F.struct("r1.record_no", "r1.header", "bases", "r1.separator", "quality").alias("read"))
    apart = [F.struct(F.lit(f"_R{k}.unmerged").alias("name"), F.struct("r1.record_no", *(f"r{k}.{x}" for x in fields)).alias("read")) for k in (1, 2)]
    written = merged.select("library", F.inline(F.when(F.col("overlap") > 0, F.array(whole)).otherwise(F.array(*apart))))
    write_fastq(written.select(F.concat("library", "name", F.lit(".fastq")).alias("source_file"), "read.*"), f"{output_dir}/reads")
    return merged.select("library", "read_id", "occurrence", "overlap", "bases", "quality")


def overrepresented_sequences(spark: SparkSession, tables_dir: str, min_share: float = 0.001) -> DataFrame:
    """Sequences that more than ``min_share`` of a file's valid reads have, and at least two.

    Reads are counted by a hash of their bases first.  Only those whose hash is frequent enough, fewer than
    1 / ``min_share`` different ones a file, are then counted by the bases themselves.
    """
    capitals = F.translate("bases", "acgtn", "ACGTN")
    reads = q.valid_records(read_table(spark, tables_dir, "paired_reads"), distinct=False).withColumn("sequence", F.xxhash64(capitals))
    # A stored copy of a record agrees in everything, another record differs in its number or content.
    copy = F.xxhash64("read_id", "bases", "quality")
    distinct = reads.select("source_file", "record_no", "sequence", copy.alias("copy")).distinct()
    counts = distinct.groupBy("source_file", "sequence").agg(F.count("*").alias("n"))
    totals = counts.groupBy("source_file").agg(F.sum("n").alias("total"))
    often = (F.col("n") > 1) & (F.col("n") / F.col("total") > min_share)
    frequent = counts.filter("n > 1").join(totals, "source_file").filter(often).select("source_file", "sequence", "total")
    found = reads.join(frequent, ["source_file", "sequence"]).select("source_file", "record_no", "read_id", "bases", "quality", "total").distinct()
    exact = found.groupBy("source_file", capitals.alias("bases"), "total").agg(F.count("*").alias("n")).filter(often)
    return exact.select("source_file", "bases", F.col("n").alias("n_reads"), (F.col("n") / F.col("total")).alias("share"))


# Reference SQL (DuckDB dialect, tables registered as views under their names).

RUN_SUMMARY_SQL = f"""
WITH files AS (SELECT source_file, count(DISTINCT record_no) AS records FROM fastq_records GROUP BY ALL),
reads AS ({VALID_RECORDS_SQL}),
letters AS (
    SELECT source_file, length(bases) AS size, length(regexp_replace(upper(bases), '[^GC]', '', 'g')) AS gc,
           length(regexp_replace(upper(bases), '[^ACGT]', '', 'g')) AS acgt, length(regexp_replace(upper(bases), '[^N]', '', 'g')) AS n,
           list_transform(string_split(quality, ''), lambda x: ascii(x) - 33) AS scores
    FROM reads
)
SELECT source_file, count(size) AS valid_reads, any_value(records) - count(size) AS invalid_reads,
       CAST(sum(size) AS BIGINT) AS total_bases, min(size) AS min_length, avg(size) AS mean_length, max(size) AS max_length,
       sum(gc) / nullif(sum(acgt), 0) AS gc_share, sum(n) / sum(size) AS n_share,
       min(list_min(scores)) AS min_score, max(list_max(scores)) AS max_score,
       sum(len(list_filter(scores, lambda x: x >= 30))) / sum(size) AS q30_share
FROM files LEFT JOIN letters USING (source_file) GROUP BY source_file
"""

TRIMMED_READS_SQL = f"""
WITH reads AS ({VALID_RECORDS_SQL}),
cut AS (SELECT *, length(regexp_replace(quality, '[!-4]+$', '')) AS size FROM reads)
SELECT source_file, record_no, read_id, bases[:size] AS bases, quality[:size] AS quality FROM cut WHERE size >= 36
"""

READ_PAIRS_SQL = f"""
WITH reads AS ({VALID_RECORDS_SQL.replace("fastq_records", "paired_reads")}),
named AS (
    SELECT regexp_extract(source_file, '^(.*)_R[12]\\.fastq$', 1) AS library, source_file LIKE '%1.fastq' AS first,
           regexp_replace(read_id, '/[12]$', '') AS read_id, record_no
    FROM reads WHERE regexp_matches(source_file, '_R[12]\\.fastq$')
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY library, first, read_id ORDER BY record_no) AS occurrence FROM named)
SELECT library, read_id, occurrence, a.record_no AS r1_record_no, b.record_no AS r2_record_no
FROM (FROM numbered WHERE first) AS a FULL JOIN (FROM numbered WHERE NOT first) AS b USING (library, read_id, occurrence)
"""

OVERREPRESENTED_SQL = f"""
WITH reads AS (SELECT source_file, translate(bases, 'acgtn', 'ACGTN') AS bases FROM ({VALID_RECORDS_SQL.replace("fastq_records", "paired_reads")})),
totals AS (SELECT source_file, count(*) AS total FROM reads GROUP BY ALL)
SELECT source_file, bases, count(*) AS n_reads, count(*) / any_value(total) AS share
FROM reads JOIN totals USING (source_file) GROUP BY source_file, bases HAVING count(*) > 1 AND count(*) / any_value(total) > 0.001
"""
