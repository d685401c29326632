"""Hash trees against a plain recursive version, with changed records and odd rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strandline.llm import manifest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(values) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Top node and the siblings of every leaf, from the bottom up."""
    places, siblings, level = list(range(len(leaves))), [[] for _ in leaves], leaves
    while len(level) > 1:
        for i, place in enumerate(places):
            siblings[i] += [level[j] for j in (place ^ 1,) if j < len(level)]
            places[i] = place // 2
        level = [h(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], siblings


def plain(rows, group, order):
    """``leaf: (subroot, root, siblings)`` for rows of (values, leaf)."""
    by_group = {}
    for row in sorted(rows, key=lambda r: ((r[order] is not None, r[order]), r["leaf"])):
        by_group.setdefault(row[group], []).append(row["leaf"])
    groups = sorted(by_group, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: tree(by_group[g]) for g in groups}
    root, upper = tree([tops[g][0] for g in groups])
    return sorted((leaf, tops[g][0], root, "".join(way + upper[i])) for i, g in enumerate(groups) for leaf, way in zip(by_group[g], tops[g][1], strict=True))


def proved(records, group, order, bits):
    leaves = records.withColumn("leaf", manifest.record_digest(*map(F.col, records.columns)))
    found = manifest.inclusion_proofs(leaves, group, [order], bits=bits)
    back = manifest.folded_root(F.col("leaf"), F.col("proof")) == F.col("root")
    rows = found.withColumn("holds", back).collect()
    assert all(r.holds for r in rows)
    got = sorted((r.leaf, r.subroot, r["root"], "".join(s.before + s.after for s in r.proof)) for r in rows)
    return got, plain([r.asDict() for r in leaves.collect()], group, order)


@pytest.mark.parametrize("bits", [1, 3, 10])
def test_trees_of_all_sizes(spark, bits):
    """Groups of 1, 2, 3 ... leaves, so that runs end odd at every level."""
    rows = [(size * 100 + i, f"g{size}", "text é" * i) for size in (1, 2, 3, 5, 8, 9, 21) for i in range(size)]
    got, want = proved(spark.createDataFrame(rows, "doc_id long, lang string, text string"), "lang", "doc_id", bits)
    assert got == want


def test_one_group_over_many_partitions(spark):
    got, want = proved(spark.range(3_000).selectExpr("id AS doc_id", "'en' AS lang").repartition(7), "lang", "doc_id", 4)
    assert got == want


def test_odd_rows(odd_documents, no_documents):
    """Null groups and ids, repeated rows, and columns named like results."""
    odd = odd_documents.union(odd_documents).withColumn("root", F.lit("mine"))
    got, want = proved(odd, "shard", "doc_id", 2)
    assert got == want and len(got) == 2 * odd_documents.count()
    empty = manifest.inclusion_proofs(no_documents.withColumn("leaf", F.lit("")), "lang", ["doc_id"])
    assert empty.count() == 0


def test_changed_record_is_found(spark):
    records = spark.range(50).selectExpr("id AS doc_id", "'x' AS lang", "id % 7 = 0 AS tampered")
    now = F.when(F.col("tampered"), F.col("doc_id") + 1).otherwise(F.col("doc_id"))
    leaves = records.select("*", manifest.record_digest(F.col("doc_id")).alias("leaf"), manifest.record_digest(now).alias("now"))
    rows = manifest.inclusion_proofs(leaves, "lang", ["doc_id"]).withColumn("folded", manifest.folded_root(F.col("now"), F.col("proof"))).collect()
    assert all((r.folded == r["root"]) != r.tampered for r in rows)
    assert leaves.filter("doc_id = 12").first().leaf == leaf_of([12])
