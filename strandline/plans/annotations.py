"""Annotation questions as table jobs, and the ten-question report.

Table jobs take the folder of Parquet tables and read ``annotations``.  The
report job takes any annotation DataFrame (for instance a TSV read with
:func:`strandline.sources.annotations.read_annotations`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.operators import annotations as ops
from strandline.session import read_table, scratch_path

# Columns the ten questions use; the report job keeps only these.
REPORT_COLUMNS = [
    "protein_accession",
    "sequence_length",
    "start",
    "stop",
    "interpro_accession",
    "interpro_description",
    "go_terms",
]


def annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "annotations")


def filter_annotated(spark: SparkSession, tables_dir: str, column: str = "interpro_accession") -> DataFrame:
    return ops.filter_annotated(annotations(spark, tables_dir), column)


def with_feature_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = ops.with_feature_size(annotations(spark, tables_dir))
    return df.select("protein_accession", "interpro_accession", "start", "stop", "feature_size")


def filter_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = ops.filter_coverage(annotations(spark, tables_dir))
    return df.select(
        "protein_accession", "interpro_accession", "interpro_description", "sequence_length", "start", "stop", "coverage"
    )


def distinct_accessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_accessions(annotations(spark, tables_dir))


def distinct_accessions_annotated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_accessions(annotations(spark, tables_dir), annotated_only=True)


def approximate_distinct_accessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approximate_distinct_accessions(annotations(spark, tables_dir))


def annotations_per_protein(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.annotations_per_protein(annotations(spark, tables_dir))


def annotations_per_protein_annotated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.annotations_per_protein(annotations(spark, tables_dir), annotated_only=True)


def most_common_go_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.most_common_go_term(annotations(spark, tables_dir))


def most_common_go_term_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.most_common_go_term(annotations(spark, tables_dir), split_terms=True)


def feature_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.first_feature_size(annotations(spark, tables_dir))


def feature_size_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.mean_feature_size(annotations(spark, tables_dir))


def top_accessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_accessions(annotations(spark, tables_dir))


def top_covering_accessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_covering_accessions(annotations(spark, tables_dir))


def top_covering_accessions_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_covering_accessions(annotations(spark, tables_dir), formula="literal")


def top_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_descriptions(annotations(spark, tables_dir))


def rarest_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rarest_descriptions(annotations(spark, tables_dir))


def top_covering_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_covering_descriptions(annotations(spark, tables_dir))


def length_count_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.length_count_r2(annotations(spark, tables_dir))


def length_count_r2_by_protein(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.length_count_r2(annotations(spark, tables_dir), by="protein")


def top_pathways(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_pathways(annotations(spark, tables_dir))


def top_k_by_count(
    spark: SparkSession, tables_dir: str, column: str = "signature_accession", k: int = 10, direction: str = "most"
) -> DataFrame:
    ranked = ops.top_k_by_count(annotations(spark, tables_dir), column, k, direction)
    return ranked.withColumnRenamed(column, "value")


# ---------------------------------------------------------------- the report


def _list_answer(ranked: DataFrame, value: str) -> DataFrame:
    """One row: the ranked list as JSON ``[{"rank":..,"value":..,"n":..}, ...]``."""
    entries = F.array_sort(F.collect_list(F.struct("rank", F.col(value).alias("value"), "n")))
    return ranked.agg(F.to_json(entries).alias("answer"))


def report_answers(df: DataFrame) -> list[DataFrame]:
    """The ten answers, each a one-row DataFrame with a text ``answer``."""
    go = ops.most_common_go_term(df)
    return [
        ops.distinct_accessions(df).select(F.col("n_accessions").cast("string").alias("answer")),
        ops.annotations_per_protein(df).select(F.col("mean_annotations").cast("string").alias("answer")),
        go.agg(F.to_json(F.first(F.struct("go_terms", "n"))).alias("answer")),
        ops.first_feature_size(df).select(F.col("feature_size").cast("string").alias("answer")),
        _list_answer(ops.top_accessions(df), "interpro_accession"),
        _list_answer(ops.top_covering_accessions(df), "interpro_accession"),
        _list_answer(ops.top_descriptions(df), "interpro_description"),
        _list_answer(ops.rarest_descriptions(df), "interpro_description"),
        _list_answer(ops.top_covering_descriptions(df), "interpro_description"),
        ops.length_count_r2(df).select(F.col("r2").cast("string").alias("answer")),
    ]


def physical_plan(df: DataFrame) -> str:
    """The formatted physical plan Spark chose for ``df`` (from ``EXPLAIN FORMATTED``)."""
    spark = df.sparkSession
    view = f"answer_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    try:
        return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {view}").first()[0]
    finally:
        spark.catalog.dropTempView(view)


REPORT_SCHEMA = "question int, answer string, plan string"


def annotation_report(spark: SparkSession, annotations_df: DataFrame, output_path: str, staging_path: str | None = None) -> DataFrame:
    """Answer the ten questions and write ``question, answer, plan`` as quoted, headerless CSV.

    The seven used columns are first written once as Parquet below the
    checkpoint folder, so the ten answers read a compact columnar copy
    instead of parsing the text input ten times.  Fields holding commas,
    quotes or line breaks are quoted, with quotes doubled.  Returns the written
    rows read back.
    """
    staging_path = staging_path or scratch_path(spark, "annotation-columns")
    annotations_df.select(*REPORT_COLUMNS).write.mode("errorifexists").parquet(staging_path)
    df = spark.read.parquet(staging_path)
    answers = report_answers(df)
    plans = [(i + 1, physical_plan(a)) for i, a in enumerate(answers)]
    numbered = [a.select(F.lit(i + 1).alias("question"), "answer") for i, a in enumerate(answers)]
    union = numbered[0]
    for a in numbered[1:]:
        union = union.unionByName(a)
    plan_df = spark.createDataFrame(plans, "question int, plan string")
    report = union.join(F.broadcast(plan_df), "question").select("question", "answer", "plan")
    report.repartition(1).sortWithinPartitions("question").write.mode("errorifexists").csv(
        output_path, header=False, quote='"', escape='"'
    )
    return read_report(spark, output_path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).csv(path, header=False, quote='"', escape='"', multiLine=True)


def annotation_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over the stored annotation table, written below the checkpoint folder."""
    return annotation_report(spark, annotations(spark, tables_dir), scratch_path(spark, "annotation-report"))


# Reference SQL (DuckDB dialect, tables registered as views under their names).

FILTER_ANNOTATED_SQL = "SELECT * FROM annotations WHERE interpro_accession IS NOT NULL AND interpro_accession <> '-'"

WITH_FEATURE_SIZE_SQL = (
    "SELECT protein_accession, interpro_accession, start, stop, stop - start AS feature_size FROM annotations"
)

_SHARE = "CASE WHEN sequence_length IS NOT NULL AND sequence_length <> 0 THEN CAST(stop - start AS DOUBLE) / sequence_length END"
_LITERAL = "CASE WHEN sequence_length IS NOT NULL AND sequence_length <> 0 THEN CAST(stop AS DOUBLE) - CAST(start AS DOUBLE) / sequence_length END"

FILTER_COVERAGE_SQL = f"""
SELECT protein_accession, interpro_accession, interpro_description, sequence_length, start, stop, coverage
FROM (SELECT *, {_SHARE} AS coverage FROM annotations) WHERE coverage > 0.9
"""

DISTINCT_ACCESSIONS_SQL = "SELECT count(*) AS n_accessions FROM (SELECT DISTINCT interpro_accession FROM annotations)"

DISTINCT_ANNOTATED_ACCESSIONS_SQL = (
    "SELECT count(DISTINCT interpro_accession) AS n_accessions FROM annotations "
    "WHERE interpro_accession IS NOT NULL AND interpro_accession <> '-'"
)

ANNOTATIONS_PER_PROTEIN_SQL = """
SELECT avg(k) AS mean_annotations FROM (
    SELECT protein_accession, count(interpro_accession) AS k FROM annotations GROUP BY protein_accession)
"""

ANNOTATED_PER_PROTEIN_SQL = """
SELECT avg(k) AS mean_annotations FROM (
    SELECT protein_accession, count(*) AS k FROM annotations
    WHERE interpro_accession IS NOT NULL AND interpro_accession <> '-' GROUP BY protein_accession)
"""

MOST_COMMON_GO_FIELD_SQL = """
SELECT go_terms, count(*) AS n FROM annotations WHERE go_terms IS NOT NULL AND go_terms <> '-'
GROUP BY go_terms ORDER BY n DESC, go_terms LIMIT 1
"""

MOST_COMMON_GO_TERM_SQL = """
SELECT go_term, count(*) AS n FROM (
    SELECT unnest(string_split(go_terms, '|')) AS go_term FROM annotations
    WHERE go_terms IS NOT NULL AND go_terms <> '-')
WHERE go_term <> '' GROUP BY go_term ORDER BY n DESC, go_term LIMIT 1
"""

FIRST_FEATURE_SIZE_SQL = """
SELECT stop - start AS feature_size FROM annotations
WHERE interpro_accession IS NOT NULL AND interpro_accession <> '-'
ORDER BY protein_accession, start, stop LIMIT 1
"""

MEAN_FEATURE_SIZE_SQL = """
SELECT avg(stop - start) AS mean_feature_size FROM annotations
WHERE interpro_accession IS NOT NULL AND interpro_accession <> '-'
"""


def _top_sql(column: str, where: str = "", order: str = "DESC", k: int = 10, alias: str | None = None) -> str:
    alias = alias or column
    return f"""
SELECT CAST(row_number() OVER (ORDER BY n {order}, v) AS INTEGER) AS rank, v AS {alias}, n FROM (
    SELECT {column} AS v, count(*) AS n FROM annotations
    WHERE {column} IS NOT NULL AND {column} <> '-' {where}
    GROUP BY {column} ORDER BY n {order}, v LIMIT {k})
"""


TOP_ACCESSIONS_SQL = _top_sql("interpro_accession")
TOP_COVERING_ACCESSIONS_SQL = _top_sql("interpro_accession", f"AND ({_SHARE}) > 0.9")
TOP_COVERING_ACCESSIONS_LITERAL_SQL = _top_sql("interpro_accession", f"AND ({_LITERAL}) > 0.9")
TOP_DESCRIPTIONS_SQL = _top_sql("interpro_description")
RAREST_DESCRIPTIONS_SQL = _top_sql("interpro_description", order="ASC")
TOP_COVERING_DESCRIPTIONS_SQL = _top_sql("interpro_description", f"AND ({_SHARE}) > 0.9")
TOP_SIGNATURES_SQL = _top_sql("signature_accession", alias="value")


def _r2_sql(key: str) -> str:
    return f"""
SELECT CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN pow(covar_pop(x, y), 2) / (var_pop(x) * var_pop(y)) END AS r2
FROM (SELECT {key}, avg(sequence_length) AS x, CAST(count(*) AS DOUBLE) AS y FROM annotations
      WHERE interpro_accession IS NOT NULL AND interpro_accession <> '-' GROUP BY {key})
WHERE x IS NOT NULL
"""


LENGTH_COUNT_R2_SQL = _r2_sql("interpro_accession")
LENGTH_COUNT_R2_BY_PROTEIN_SQL = _r2_sql("protein_accession")

TOP_PATHWAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, pathway) AS INTEGER) AS rank, pathway, n FROM (
    SELECT pathway, count(*) AS n FROM (
        SELECT unnest(string_split(pathways, '|')) AS pathway FROM annotations
        WHERE pathways IS NOT NULL AND pathways <> '-')
    WHERE pathway <> '' GROUP BY pathway ORDER BY n DESC, pathway LIMIT 10)
"""
