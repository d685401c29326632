"""Headerless tab-separated InterProScan output with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The fifteen InterProScan TSV columns, in file order.
ANNOTATION_SCHEMA = (
    "protein_accession string, sequence_md5 string, sequence_length int, analysis string, "
    "signature_accession string, signature_description string, start int, stop int, score string, "
    "status string, run_date string, interpro_accession string, interpro_description string, "
    "go_terms string, pathways string"
)


def read_annotations(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line, fields split on tabs only.

    Quote processing is off, so a leading ``"`` or a comma is plain text; ``-``
    stays ``-``.  Lines with 13 fields get NULL go_terms and pathways, and a
    non-integer length, start or stop becomes NULL.  Text keeps its case and
    inner or trailing spaces.
    """
    return spark.read.csv(
        paths,
        schema=ANNOTATION_SCHEMA,
        sep="\t",
        quote="",
        header=False,
        mode="PERMISSIVE",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        encoding="UTF-8",
    )
