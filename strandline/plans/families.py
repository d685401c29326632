"""Jobs on protein families: which keep company, and what their proteins do.

Each job takes a folder of Parquet tables; the SQL beside it states its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strandline.functions.hypergeometric import at_least
from strandline.operators.annotations import filter_annotated
from strandline.operators.graph import connected_components
from strandline.plans.summaries import FAMILY_COOCCURRENCE_SQL, PROTEIN_FUNCTION_SQL, family_cooccurrence
from strandline.session import checkpoint_root, read_table, ship_package


def family_clusters(spark: SparkSession, tables_dir: str, min_jaccard: float = 0.1) -> DataFrame:
    """Families joined by chains of pairs that share at least ``min_jaccard`` of their proteins."""
    rows = filter_annotated(read_table(spark, tables_dir, "annotations"), "interpro_accession")
    links = family_cooccurrence(spark, tables_dir).filter(F.col("jaccard") >= min_jaccard).select("family_a", "family_b")
    clusters = connected_components(links).withColumnRenamed("node", "interpro_accession")
    found = rows.select("interpro_accession").distinct().join(clusters, "interpro_accession", "left")
    named = found.select("interpro_accession", F.coalesce("component", "interpro_accession").alias("cluster_id")).checkpoint()
    return named.join(named.groupBy("cluster_id").agg(F.count("*").alias("n_families")), "cluster_id").select("interpro_accession", "cluster_id", "n_families")


def domain_architectures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders in which families follow each other along proteins, with the number of proteins built that way.

    A family counts once for each protein, at its first match; families that start together follow in code-point order.
    """
    rows = filter_annotated(read_table(spark, tables_dir, "annotations"), "interpro_accession")
    firsts = rows.groupBy("protein_accession", "interpro_accession").agg(F.min("start").alias("start"))
    placed = F.sort_array(F.collect_list(F.struct("start", "interpro_accession")))
    proteins = firsts.groupBy("protein_accession").agg(placed["interpro_accession"].alias("architecture"))
    return proteins.groupBy("architecture").agg(F.count("*").alias("n_proteins"), F.min("protein_accession").alias("example_protein"))


def corrected(tests: DataFrame) -> DataFrame:
    """``tests`` with ``q_value``: each ``p_value`` corrected for the number of tests (Benjamini and Hochberg).

    Different p-values are sorted across partitions; ranks and minima are then carried from partition to partition.
    """
    checkpoint_root(tests.sparkSession)
    values = tests.groupBy("p_value").agg(F.count("*").alias("n")).checkpoint()
    placed = values.repartitionByRange("p_value").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = placed.groupBy("part").agg(F.sum("n").alias("held"))
    up = Window.orderBy("part")  # one row for each partition
    offsets = parts.select("part", (F.sum("held").over(up) - F.col("held")).alias("before"), F.sum("held").over(Window.partitionBy()).alias("m"))
    inside = Window.partitionBy("part")
    rank = F.col("before") + F.sum("n").over(inside.orderBy("p_value"))
    ranked = placed.join(offsets, "part").select("p_value", "part", (F.col("m") * F.col("p_value") / rank).alias("q")).checkpoint()
    behind = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    later = ranked.groupBy("part").agg(F.min("q").alias("least")).select("part", F.min("least").over(behind).alias("later"))
    here = F.min("q").over(inside.orderBy(F.desc("p_value")))
    return tests.join(ranked.join(later, "part").select("p_value", F.least(here, "later").alias("q_value")), "p_value")


def go_term_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GO terms of every family, with the chance of finding them so often on that many proteins.

    Only proteins with a GO term take part.  A chance is worked out once for equal counts.
    """
    rows = read_table(spark, tables_dir, "annotations")
    terms = rows.select("protein_accession", F.explode(F.split("go_terms", r"\|")).alias("go_term")).filter("go_term NOT IN ('', '-')").distinct().checkpoint()
    known = terms.select("protein_accession").distinct()
    held = filter_annotated(rows, "interpro_accession").select("protein_accession", "interpro_accession").distinct()
    # Protein accessions may be null; they count as one protein.
    same = held["protein_accession"].eqNullSafe(known["protein_accession"])
    held = held.join(known, same, "left_semi").checkpoint()
    both = held.join(terms, held["protein_accession"].eqNullSafe(terms["protein_accession"])).groupBy("interpro_accession", "go_term").agg(F.count("*").alias("n_both"))
    counts = both.join(held.groupBy("interpro_accession").agg(F.count("*").alias("n_family")), "interpro_accession")
    counts = counts.join(terms.groupBy("go_term").agg(F.count("*").alias("n_term")), "go_term").checkpoint()
    total = known.count()

    @F.udf("double", useArrow=True)
    def chance(n_both: int, n_term: int, n_family: int) -> float:
        return at_least(n_both, total, n_term, n_family)

    ship_package(spark)
    sizes = ["n_family", "n_term", "n_both"]
    chances = counts.select(*sizes).distinct().withColumn("p_value", chance("n_both", "n_term", "n_family")).checkpoint()
    return corrected(counts.join(chances, sizes)).select("interpro_accession", "go_term", *sizes, "p_value", "q_value")


# Reference SQL (DuckDB dialect, tables registered as views under their names).

FAMILY_CLUSTERS_SQL = f"""
WITH RECURSIVE pairs AS ({FAMILY_COOCCURRENCE_SQL}),
links AS (SELECT family_a AS a, family_b AS b FROM pairs WHERE jaccard >= 0.1 UNION SELECT family_b, family_a FROM pairs WHERE jaccard >= 0.1),
families AS (SELECT DISTINCT interpro_accession AS a FROM annotations WHERE interpro_accession <> '-'),
reached AS (SELECT a, a AS b FROM families UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a)
SELECT a AS interpro_accession, min(b) AS cluster_id, count(*) AS n_families FROM reached GROUP BY a
"""

DOMAIN_ARCHITECTURES_SQL = """
WITH firsts AS (
    SELECT protein_accession, interpro_accession, min(start) AS place FROM annotations WHERE interpro_accession <> '-' GROUP BY ALL
),
proteins AS (SELECT protein_accession, list(interpro_accession ORDER BY place, interpro_accession) AS architecture FROM firsts GROUP BY protein_accession)
SELECT architecture, count(*) AS n_proteins, min(protein_accession) AS example_protein FROM proteins GROUP BY architecture
"""

GO_TERM_ENRICHMENT_SQL = f"""
WITH proteins AS (SELECT * FROM ({PROTEIN_FUNCTION_SQL}) WHERE len(go_terms) > 0),
families AS (SELECT f, count(*) AS n_family FROM (SELECT unnest(interpro_accessions) AS f FROM proteins) GROUP BY f),
terms AS (SELECT t, count(*) AS n_term FROM (SELECT unnest(go_terms) AS t FROM proteins) GROUP BY t),
both_held AS (
    SELECT f, t, count(*) AS n_both FROM (SELECT f, unnest(go_terms) AS t FROM (SELECT unnest(interpro_accessions) AS f, go_terms FROM proteins)) GROUP BY f, t
),
chances AS (
    SELECT *, list_sum(list_transform(range(n_both, least(n_family, n_term) + 1), lambda k: CASE WHEN n - n_term - n_family + k < 0 THEN 0 ELSE exp(
               lgamma(n_term + 1) - lgamma(k + 1) - lgamma(n_term - k + 1)
               + lgamma(n - n_term + 1) - lgamma(n_family - k + 1) - lgamma(n - n_term - n_family + k + 1)
               - lgamma(n + 1) + lgamma(n_family + 1) + lgamma(n - n_family + 1)) END)) AS p
    FROM both_held JOIN families USING (f) JOIN terms USING (t), (SELECT count(*) AS n FROM proteins)
),
ranked AS (SELECT *, count(*) OVER () * p / count(*) OVER (ORDER BY p) AS q FROM chances)
SELECT f AS interpro_accession, t AS go_term, n_family, n_term, n_both, p AS p_value, min(q) OVER (ORDER BY p DESC) AS q_value FROM ranked
"""
