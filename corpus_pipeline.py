"""From raw documents to token ids for language-model training.

Five stages, each over all that the one before kept: documents without a
recognisable language go, recurring lines are cut, one document of each group of
near duplicates stays, documents with benchmark items go, and the rest is encoded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strandline.llm import byte_bpe, decontamination, language, line_templates, near_duplicates
from strandline.session import checkpoint_root


def identify_language(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return language.keep_identified(documents)


def drop_recurring_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return line_templates.without_boilerplate(documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return near_duplicates.first_of_each_group(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return decontamination.without_leaks(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return byte_bpe.encode_and_decode(documents, byte_bpe.rank_file())


STAGES = [
    ("language", identify_language),
    ("lines", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes a table that the next one reads."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, documents, tables_dir).write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
    return documents
