"""Shards: equal texts together, no gaps, and loads as even as a plain greedy assignment."""

from __future__ import annotations

import zlib
from collections import defaultdict

from strandline.llm import sharding


def loads(rows):
    total = defaultdict(int)
    for r in rows:
        total[r.shard] += r["size"]
    return total


def test_all_documents(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = sharding.document_shards(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    homes, slots = defaultdict(set), defaultdict(list)
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        homes[texts[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(x) == 1 for x in homes.values())
    assert sorted(slots) == list(range(24))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(loads(rows).values()) < 1.01 * min(loads(rows).values())


def test_pools_keep_shards_even(spark):
    """Far more groups than places in the list: small ones meet in pools."""
    documents = spark.range(20_000).selectExpr("id AS doc_id", "repeat('x', cast(id % 97 AS int)) || id AS text")
    rows = sharding.assign_shards(documents, 4, grain=25).collect()
    assert len(rows) == 20_000
    assert max(loads(rows).values()) < 1.01 * min(loads(rows).values())


def test_hot_group_stays_whole(spark):
    documents = spark.range(3_000).selectExpr("id AS doc_id", "IF(id % 3 = 0, repeat('same', 50), string(id)) AS text")
    rows = sharding.assign_shards(documents, 4).collect()
    assert len({r.shard for r in rows if r["size"] == 208}) == 1 and len({r.shard for r in rows}) == 4


def test_odd_rows(odd_documents, no_documents):
    rows = sharding.assign_shards(odd_documents, 3).collect()
    assert len(rows) == odd_documents.count()
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)
    assert sharding.assign_shards(no_documents, 3).count() == 0


def test_largest_first():
    placed = sharding.least_loaded([("a", 5), ("b", 4), ("c", 3), ("d", 3), ("e", 3)], 2)
    assert placed == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 1}
