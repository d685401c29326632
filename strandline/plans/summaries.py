"""Summary tables per read, protein, family pair and experiment, for tools that start from them.

Each job takes a folder of Parquet tables; the SQL beside it states its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strandline.operators import quality as q
from strandline.operators.annotations import filter_annotated
from strandline.plans.quality import VALID_RECORDS_SQL
from strandline.session import read_table


def per_read_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest score and share of bases below 20 of every valid, distinct read."""
    reads = q.valid_records(read_table(spark, tables_dir, "fastq_records"))
    low = F.length(F.regexp_replace("quality", "[^!-4]", "")) / F.length("quality")
    lowest = F.ascii(F.array_min(F.split("quality", ""))) - 33
    return reads.select("source_file", "record_no", "read_id", lowest.alias("min_score"), low.alias("share_below_q20"))


def timing_speedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serial pool time over pool and over MPI time, per experiment and worker count."""

    def times(table: str, key: str, name: str) -> DataFrame:
        rows = read_table(spark, tables_dir, table)
        return rows.groupBy("experiment_id", F.col(key).alias("workers")).agg(F.avg(F.when(~F.isnan("seconds"), F.col("seconds"))).alias(name))

    pool, mpi = times("pool_timings", "cores", "pool"), times("mpi_timings", "ranks", "mpi")
    serial = pool.filter("workers = 1").select("experiment_id", F.col("pool").alias("serial"))
    both = pool.join(mpi, ["experiment_id", "workers"], "full").join(serial, "experiment_id", "left")
    return both.select("experiment_id", "workers", F.try_divide("serial", "pool").alias("pool_speedup"), F.try_divide("serial", "mpi").alias("mpi_speedup"))


def protein_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residues of each protein that annotated features cover, overlaps counted once."""
    rows = read_table(spark, tables_dir, "annotations")
    proteins = rows.groupBy("protein_accession").agg(F.max("sequence_length").alias("sequence_length"))
    matches = filter_annotated(rows, "interpro_accession").filter("start <= stop").select("protein_accession", F.greatest("start", F.lit(1)).alias("start"), "stop").distinct()
    placed = matches.join(proteins, "protein_accession").withColumn("stop", F.least("stop", "sequence_length"))
    before = Window.partitionBy("protein_accession").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.col("start") - 1, F.coalesce(F.max("stop").over(before), F.lit(0)))
    covered = placed.withColumn("new", F.greatest(F.col("stop") - reached, F.lit(0))).groupBy("protein_accession").agg(F.sum("new").alias("covered"))
    residues = F.when(F.col("sequence_length") > 0, F.coalesce("covered", F.lit(0)))
    joined = proteins.join(covered, "protein_accession", "left")
    return joined.select("protein_accession", "sequence_length", residues.alias("covered_residues"), (residues / F.col("sequence_length")).alias("coverage"))


def family_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of families on the same protein, with the proteins they share and their Jaccard index."""
    rows = filter_annotated(read_table(spark, tables_dir, "annotations"), "interpro_accession")
    held = rows.select("protein_accession", F.col("interpro_accession").alias("family")).distinct()
    sizes = held.groupBy("family").count()
    one, two = (held.withColumnRenamed("family", f"family_{x}") for x in "ab")
    shared = one.join(two, "protein_accession").filter("family_a < family_b").groupBy("family_a", "family_b").agg(F.count("*").alias("n_proteins"))
    for x in "ab":
        shared = shared.join(sizes.select(F.col("family").alias(f"family_{x}"), F.col("count").alias(f"n_{x}")), f"family_{x}")
    return shared.select("family_a", "family_b", "n_proteins", (F.col("n_proteins") / (F.col("n_a") + F.col("n_b") - F.col("n_proteins"))).alias("jaccard"))


def protein_function_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families, GO terms and pathways of every protein, each list distinct and in order."""

    def listed(column: str, separator: str | None) -> Column:
        values = F.collect_set(column)
        if separator:
            values = F.flatten(F.transform(values, lambda x: F.split(x, separator)))
        kept = F.filter(F.array_distinct(values), lambda x: (x != "-") & ((x != "") if separator else F.lit(True)))
        return F.array_sort(kept).alias(column if separator else "interpro_accessions")

    rows = read_table(spark, tables_dir, "annotations")
    return rows.groupBy("protein_accession").agg(listed("interpro_accession", None), listed("go_terms", r"\|"), listed("pathways", r"\|"))


READ_SUMMARY_SQL = f"WITH reads AS ({VALID_RECORDS_SQL})" + """
SELECT source_file, record_no, read_id,
       list_min(list_transform(string_split(quality, ''), lambda x: ascii(x))) - 33 AS min_score,
       len(list_filter(string_split(quality, ''), lambda x: ascii(x) < 53)) / length(quality) AS share_below_q20
FROM reads
"""

TIMING_SPEEDUP_SQL = """
WITH pool AS (
    SELECT experiment_id, cores AS workers, avg(seconds) FILTER (NOT isnan(seconds)) AS t FROM pool_timings GROUP BY ALL
), mpi AS (
    SELECT experiment_id, ranks AS workers, avg(seconds) FILTER (NOT isnan(seconds)) AS t FROM mpi_timings GROUP BY ALL
), serial AS (SELECT experiment_id, t FROM pool WHERE workers = 1)
SELECT experiment_id, workers, serial.t / nullif(pool.t, 0) AS pool_speedup, serial.t / nullif(mpi.t, 0) AS mpi_speedup
FROM pool FULL JOIN mpi USING (experiment_id, workers) LEFT JOIN serial USING (experiment_id)
"""

PROTEIN_COVERAGE_SQL = """
WITH proteins AS (
    SELECT protein_accession, max(sequence_length) AS sequence_length FROM annotations GROUP BY ALL
), residues AS (
    SELECT DISTINCT protein_accession, unnest(range(greatest(start, 1), least(stop, p.sequence_length) + 1)) AS residue
    FROM annotations JOIN proteins AS p USING (protein_accession)
    WHERE interpro_accession <> '-' AND start <= stop AND p.sequence_length > 0
), covered AS (SELECT protein_accession, count(*) AS n FROM residues GROUP BY ALL)
SELECT protein_accession, sequence_length,
       CASE WHEN sequence_length > 0 THEN coalesce(n, 0) END AS covered_residues,
       CASE WHEN sequence_length > 0 THEN coalesce(n, 0) / sequence_length END AS coverage
FROM proteins LEFT JOIN covered USING (protein_accession)
"""

FAMILY_COOCCURRENCE_SQL = """
WITH held AS (
    SELECT DISTINCT protein_accession AS protein, interpro_accession AS family FROM annotations WHERE interpro_accession <> '-'
), sizes AS (SELECT family, count(*) AS n FROM held GROUP BY ALL)
SELECT a.family AS family_a, b.family AS family_b, count(*) AS n_proteins,
       count(*) / (any_value(x.n) + any_value(y.n) - count(*)) AS jaccard
FROM held AS a JOIN held AS b ON a.protein = b.protein AND a.family < b.family
JOIN sizes AS x ON x.family = a.family JOIN sizes AS y ON y.family = b.family
GROUP BY ALL
"""

PROTEIN_FUNCTION_SQL = """
SELECT protein_accession,
       coalesce(list_sort(list(DISTINCT interpro_accession) FILTER (interpro_accession <> '-')), []) AS interpro_accessions,
       list_sort(list_distinct(list_filter(flatten(coalesce(list(string_split(go_terms, '|')) FILTER (go_terms IS NOT NULL), [])), lambda x: x NOT IN ('', '-')))) AS go_terms,
       list_sort(list_distinct(list_filter(flatten(coalesce(list(string_split(pathways, '|')) FILTER (pathways IS NOT NULL), [])), lambda x: x NOT IN ('', '-')))) AS pathways
FROM annotations GROUP BY protein_accession
"""
