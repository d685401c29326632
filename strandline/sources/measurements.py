"""Keyed timing measurements from CSV with a header line; the text NULL is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_measurements(spark: SparkSession, paths: str | list[str], key: str) -> DataFrame:
    """Read ``experiment_id,<key>,seconds`` rows with a declared schema."""
    schema = f"experiment_id bigint, {key} int, seconds double"
    return spark.read.csv(paths, schema=schema, header=True, nullValue="NULL", enforceSchema=False)
