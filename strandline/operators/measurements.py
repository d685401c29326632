"""Paired comparison of two timing tables: join, mean difference and paired t-test.

Pairs are formed within each experiment by equal worker counts.  The pair
list itself is an inner join; the statistics never build it: each table is
aggregated per key first (counts, sums, central moments), one row per key
and side is joined, and the pair statistics follow exactly from those
moments.  Only the Student t tail probability runs in Python, once per
experiment row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.stats import t_test_p_value
from strandline.session import ship_package


def label_measurements(pool: DataFrame, mpi: DataFrame) -> DataFrame:
    """Both tables stacked as ``source, experiment_id, workers, seconds``."""
    return pool.select(
        F.lit("pool").alias("source"), "experiment_id", F.col("cores").alias("workers"), "seconds"
    ).unionByName(
        mpi.select(F.lit("mpi").alias("source"), "experiment_id", F.col("ranks").alias("workers"), "seconds")
    )


def pair_measurements(pool: DataFrame, mpi: DataFrame) -> DataFrame:
    """Inner join on experiment and ``cores = ranks``; every matching pair of rows is kept."""
    left = pool.select("experiment_id", F.col("cores").alias("workers"), F.col("seconds").alias("pool_seconds"))
    right = mpi.select("experiment_id", F.col("ranks").alias("workers"), F.col("seconds").alias("mpi_seconds"))
    pairs = left.join(right, ["experiment_id", "workers"], "inner")
    return pairs.withColumn("complete", F.col("pool_seconds").isNotNull() & F.col("mpi_seconds").isNotNull())


def key_moments(pool: DataFrame, mpi: DataFrame) -> DataFrame:
    """One row per experiment and worker count present in both tables, with each side's moments.

    ``m_*`` counts rows, ``n_*`` non-NULL times, ``s_*`` their sum and ``q_*``
    their sum of squared deviations from their mean, ``low_*`` and ``high_*``
    their range.  Each side is aggregated
    before the join, so a key repeated many times costs one row, not the
    product of its repeats.
    """
    def side(df: DataFrame, key: str, tag: str) -> DataFrame:
        return df.groupBy("experiment_id", F.col(key).alias("workers")).agg(
            F.count(F.lit(1)).alias(f"m_{tag}"),
            F.count("seconds").alias(f"n_{tag}"),
            F.sum("seconds").alias(f"s_{tag}"),
            F.min("seconds").alias(f"low_{tag}"),
            F.max("seconds").alias(f"high_{tag}"),
            (F.var_pop("seconds") * F.count("seconds")).alias(f"q_{tag}"),
        )

    return side(pool, "cores", "pool").join(side(mpi, "ranks", "mpi"), ["experiment_id", "workers"])


def _pair_statistics(moments: DataFrame) -> DataFrame:
    """Mean difference and paired-difference moments per experiment, from per-key moments.

    Within a key every pool time pairs with every MPI time, so the complete
    pairs number ``n_pool * n_mpi``, their differences have mean
    ``mean_pool - mean_mpi`` and squared deviations ``n_mpi * q_pool + n_pool * q_mpi``.
    Keys are then merged with the parallel-variance formula.
    """
    pairs = F.col("n_pool") * F.col("n_mpi")
    key_mean = F.when(pairs > 0, F.col("s_pool") / F.col("n_pool") - F.col("s_mpi") / F.col("n_mpi"))
    key_m2 = F.when(pairs > 0, F.col("n_mpi") * F.coalesce("q_pool", F.lit(0.0)) + F.col("n_pool") * F.coalesce("q_mpi", F.lit(0.0)))
    per_key = moments.select(
        "experiment_id",
        (F.col("m_pool") * F.col("m_mpi")).alias("rows"),
        (F.col("m_mpi") * F.col("s_pool")).alias("pool_sum"),
        (F.col("m_mpi") * F.col("n_pool")).alias("pool_n"),
        (F.col("m_pool") * F.col("s_mpi")).alias("mpi_sum"),
        (F.col("m_pool") * F.col("n_mpi")).alias("mpi_n"),
        pairs.alias("k_n"),
        key_mean.alias("k_mean"),
        key_m2.alias("k_m2"),
        (F.col("low_pool") - F.col("high_mpi")).alias("k_low"),
        (F.col("high_pool") - F.col("low_mpi")).alias("k_high"),
    )
    in_experiment = Window.partitionBy("experiment_id")
    n = F.sum("k_n").over(in_experiment)
    mean = F.try_divide(F.sum(F.col("k_n") * F.col("k_mean")).over(in_experiment), n)
    with_mean = per_key.withColumn("_mean", F.when(n > 0, mean))
    between = F.col("k_n") * F.pow(F.col("k_mean") - F.col("_mean"), 2)
    # Sums round, so whether all differences are equal is read from the smallest and the largest.
    same = F.max("k_high") == F.min("k_low")
    return with_mean.groupBy("experiment_id").agg(
        F.sum("rows").alias("_rows"),
        F.try_divide(F.sum("pool_sum"), F.sum("pool_n")).alias("_pool_mean"),
        F.try_divide(F.sum("mpi_sum"), F.sum("mpi_n")).alias("_mpi_mean"),
        F.sum("k_n").cast("long").alias("n_pairs"),
        F.first("_mean", ignorenulls=True).alias("paired_mean_difference"),
        F.when(same, F.lit(0.0)).otherwise(F.sum(F.coalesce("k_m2", F.lit(0.0))) + F.sum(F.coalesce(between, F.lit(0.0)))).alias("_m2"),
    ).filter(F.col("_rows") > 0)


def _with_t_and_p(stats: DataFrame) -> DataFrame:
    ship_package(stats.sparkSession)
    n = F.col("n_pairs").cast("double")
    sd = F.sqrt(F.try_divide(F.col("_m2"), n - F.lit(1.0)))
    defined = (F.col("n_pairs") >= 2) & (F.col("_m2") > 0)
    with_t = stats.withColumn("t", F.when(defined, F.try_divide(F.col("paired_mean_difference"), sd / F.sqrt(n))))
    return with_t.withColumn("p", t_test_p_value(F.col("t"), (F.col("n_pairs") - 1).cast("double")))


def mean_difference(pool: DataFrame, mpi: DataFrame) -> DataFrame:
    """Per experiment with at least one pair: mean pool time minus mean MPI time over the pairs.

    Each side skips its own NULLs, so a pair missing one time still counts for
    the other side.
    """
    stats = _pair_statistics(key_moments(pool, mpi))
    return stats.select("experiment_id", (F.col("_pool_mean") - F.col("_mpi_mean")).alias("mean_difference"))


def paired_t_test(pool: DataFrame, mpi: DataFrame) -> DataFrame:
    """Two-sided paired t-test over complete pairs, per experiment.

    ``t`` and ``p`` are NULL when fewer than two complete pairs remain or the
    differences do not vary; the mean difference is NULL without complete pairs.
    """
    stats = _with_t_and_p(_pair_statistics(key_moments(pool, mpi)))
    return stats.select("experiment_id", "n_pairs", "paired_mean_difference", "t", "p")


def timing_comparison(pool: DataFrame, mpi: DataFrame) -> DataFrame:
    """Mean difference and paired t-test per experiment, from one per-key aggregation of each side."""
    stats = _with_t_and_p(_pair_statistics(key_moments(pool, mpi)))
    return stats.select(
        "experiment_id",
        (F.col("_pool_mean") - F.col("_mpi_mean")).alias("mean_difference"),
        "n_pairs",
        "paired_mean_difference",
        "t",
        "p",
    )
