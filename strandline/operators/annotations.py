"""Frequency, coverage and correlation questions over protein annotations.

Every function takes an annotation DataFrame (see
:mod:`strandline.sources.annotations`) and returns a lazy DataFrame.  Counting
questions aggregate with map-side partial aggregation, so a family holding a
large share of rows costs one row per task in the shuffle; rankings take the
top k with ``orderBy(...).limit(k)``, which Spark runs as a per-task top-k
followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACEHOLDER = "-"
COVERAGE_THRESHOLD = 0.9


def is_annotated(c: Column) -> Column:
    """Neither NULL nor exactly the placeholder ``-``."""
    return c.isNotNull() & (c != F.lit(PLACEHOLDER))


def filter_annotated(df: DataFrame, column: str = "interpro_accession") -> DataFrame:
    """Rows whose ``column`` is neither NULL nor exactly ``-``; other values, such as ``' -'``, stay."""
    return df.filter(is_annotated(F.col(column)))


def feature_size() -> Column:
    """``stop - start``, without adding 1."""
    return (F.col("stop") - F.col("start")).alias("feature_size")


def with_feature_size(df: DataFrame) -> DataFrame:
    return df.withColumn("feature_size", F.col("stop") - F.col("start"))


def coverage(formula: str = "share") -> Column:
    """Share of the protein a match covers.

    ``share`` is ``(stop - start) / sequence_length``.  ``literal`` is
    ``stop - start / sequence_length``, the precedence-slip reading that lets
    almost every row pass.  NULL for a NULL or zero length.
    """
    length = F.col("sequence_length").cast("double")
    if formula == "share":
        value = F.try_divide((F.col("stop") - F.col("start")).cast("double"), length)
    elif formula == "literal":
        value = F.col("stop").cast("double") - F.try_divide(F.col("start").cast("double"), length)
    else:
        raise ValueError(f"unknown coverage formula {formula!r}")
    return F.when(length.isNotNull() & (length != 0), value)


def filter_coverage(df: DataFrame, threshold: float = COVERAGE_THRESHOLD, formula: str = "share") -> DataFrame:
    """Matches whose coverage is strictly above ``threshold``, with ``coverage`` added.

    The length checks are separate conjuncts so that they reach the scan.
    """
    length = F.col("sequence_length")
    known = df.filter(length.isNotNull() & (length != 0))
    return known.withColumn("coverage", coverage(formula)).filter(F.col("coverage") > F.lit(threshold))


def top_k_by_count(df: DataFrame, column: str, k: int = 10, direction: str = "most") -> DataFrame:
    """The ``k`` most (or least) frequent annotated values of ``column``.

    Columns ``rank, <column>, n``.  Ties break by value in code-point order and
    rank runs from 1.
    """
    if direction not in ("most", "least"):
        raise ValueError("direction must be 'most' or 'least'")
    counts = filter_annotated(df, column).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    by_count = F.desc("n") if direction == "most" else F.asc("n")
    order = [by_count, F.asc(column)]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", column, "n")


def distinct_accessions(df: DataFrame, annotated_only: bool = False) -> DataFrame:
    """Number of distinct accession values; ``-`` and NULL count unless ``annotated_only``."""
    src = filter_annotated(df) if annotated_only else df
    return src.select("interpro_accession").distinct().agg(F.count(F.lit(1)).alias("n_accessions"))


def approximate_distinct_accessions(df: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the annotated distinct count, for very large inputs."""
    return filter_annotated(df).agg(
        F.approx_count_distinct("interpro_accession", rsd=relative_sd).cast("double").alias("n_accessions_estimate")
    )


def annotations_per_protein(df: DataFrame, annotated_only: bool = False) -> DataFrame:
    """Mean over proteins of their number of non-NULL accessions (``-`` counts unless ``annotated_only``)."""
    src = filter_annotated(df) if annotated_only else df
    per_protein = src.groupBy("protein_accession").agg(F.count("interpro_accession").alias("k"))
    return per_protein.agg(F.avg("k").alias("mean_annotations"))


def most_common_go_term(df: DataFrame, split_terms: bool = False) -> DataFrame:
    """The most frequent GO field (whole, or single terms with ``split_terms``) and its count."""
    src = filter_annotated(df, "go_terms")
    if split_terms:
        terms = src.select(F.explode(F.split("go_terms", "\\|")).alias("go_term")).filter(F.col("go_term") != "")
        counts = terms.groupBy("go_term").agg(F.count(F.lit(1)).alias("n"))
        return counts.orderBy(F.desc("n"), F.asc("go_term")).limit(1)
    counts = src.groupBy("go_terms").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("go_terms")).limit(1)


def top_pathways(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent single pathways: ``rank, pathway, n``.

    The pipe-joined pathways field of annotated rows (neither NULL nor ``-``)
    is split into entries such as ``MetaCyc: PWY-101``; empty pieces are dropped.
    """
    entries = filter_annotated(df, "pathways").select(F.explode(F.split("pathways", "\\|")).alias("pathway"))
    return top_k_by_count(entries.filter(F.col("pathway") != ""), "pathway", k)


def first_feature_size(df: DataFrame, order: tuple[str, ...] = ("protein_accession", "start", "stop")) -> DataFrame:
    """Size of the first annotated feature in the given row order."""
    first = filter_annotated(df).orderBy(*order).limit(1)
    return first.select(feature_size())


def mean_feature_size(df: DataFrame) -> DataFrame:
    """Order-free summary: mean ``stop - start`` over annotated features."""
    return filter_annotated(df).agg(F.avg(F.col("stop") - F.col("start")).alias("mean_feature_size"))


def top_accessions(df: DataFrame, k: int = 10) -> DataFrame:
    return top_k_by_count(df, "interpro_accession", k)


def top_covering_accessions(df: DataFrame, k: int = 10, formula: str = "share") -> DataFrame:
    return top_k_by_count(filter_coverage(df, formula=formula), "interpro_accession", k)


def top_descriptions(df: DataFrame, k: int = 10) -> DataFrame:
    return top_k_by_count(df, "interpro_description", k)


def rarest_descriptions(df: DataFrame, k: int = 10) -> DataFrame:
    return top_k_by_count(df, "interpro_description", k, direction="least")


def top_covering_descriptions(df: DataFrame, k: int = 10, formula: str = "share") -> DataFrame:
    return top_k_by_count(filter_coverage(df, formula=formula), "interpro_description", k)


def length_count_r2(df: DataFrame, by: str = "accession") -> DataFrame:
    """Squared Pearson correlation of mean sequence length and row count per group.

    ``by="accession"`` groups by InterPro accession, ``by="protein"`` by protein.
    Population moments; NULL when a variance is 0 or fewer than two groups.
    """
    key = {"accession": "interpro_accession", "protein": "protein_accession"}[by]
    per = filter_annotated(df).groupBy(key).agg(
        F.avg("sequence_length").alias("x"), F.count(F.lit(1)).cast("double").alias("y")
    )
    per = per.filter(F.col("x").isNotNull())
    moments = per.agg(
        F.count(F.lit(1)).alias("groups"),
        F.covar_pop("x", "y").alias("cov"),
        F.var_pop("x").alias("var_x"),
        F.var_pop("y").alias("var_y"),
    )
    defined = (F.col("groups") >= 2) & (F.col("var_x") > 0) & (F.col("var_y") > 0)
    return moments.select(
        F.when(defined, F.try_divide(F.pow(F.col("cov"), 2), F.col("var_x") * F.col("var_y"))).alias("r2")
    )
