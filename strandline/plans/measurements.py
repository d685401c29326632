"""Timing comparison jobs over the stored pool and MPI timing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strandline.operators import measurements as ops
from strandline.session import read_table
from strandline.sources.measurements import read_measurements


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "pool_timings"), read_table(spark, tables_dir, "mpi_timings")


def pair_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.pair_measurements(*_tables(spark, tables_dir))


def mean_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.mean_difference(*_tables(spark, tables_dir))


def paired_t_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.paired_t_test(*_tables(spark, tables_dir))


def read_timing_csvs(spark: SparkSession, pool_path: str, mpi_path: str) -> DataFrame:
    """Both CSV inputs as ``source, experiment_id, workers, seconds``."""
    return ops.label_measurements(read_measurements(spark, pool_path, "cores"), read_measurements(spark, mpi_path, "ranks"))


def timing_comparison_report(spark: SparkSession, pool_path: str, mpi_path: str, output_path: str | None = None) -> DataFrame:
    """Read both timing CSVs, pair them and compare; optionally write the table as Parquet."""
    pool = read_measurements(spark, pool_path, "cores")
    mpi = read_measurements(spark, mpi_path, "ranks")
    report = ops.timing_comparison(pool, mpi)
    if output_path is None:
        return report
    report.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


# Reference SQL (DuckDB dialect); the p-value has no SQL form and is left out.

_PAIRS = """
SELECT p.experiment_id, p.cores AS workers, p.seconds AS pool_seconds, m.seconds AS mpi_seconds,
       p.seconds IS NOT NULL AND m.seconds IS NOT NULL AS complete
FROM pool_timings p JOIN mpi_timings m ON p.experiment_id = m.experiment_id AND p.cores = m.ranks
"""

PAIR_MEASUREMENTS_SQL = _PAIRS

MEAN_DIFFERENCE_SQL = f"""
SELECT experiment_id, avg(pool_seconds) - avg(mpi_seconds) AS mean_difference
FROM ({_PAIRS}) GROUP BY experiment_id
"""

READ_MEASUREMENTS_SQL = """
SELECT 'pool' AS source, experiment_id, cores AS workers, seconds FROM pool_timings
UNION ALL SELECT 'mpi', experiment_id, ranks, seconds FROM mpi_timings
"""
