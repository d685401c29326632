"""Shards of nearly equal size that keep groups of documents together.

Groups are taken from the largest to the smallest, and each goes to the shard
that holds least so far (longest processing time first), which a heap finds.
A corpus has too many groups for one such list.  All groups below a small share
of a shard are therefore pooled first, by hash, into a fixed number of pools;
a pool is placed like a group.  The list is then bounded by ``shards`` and
``grain`` alone, whatever the number of documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.session import checkpoint_root


def least_loaded(sizes: Iterable[tuple[object, int]], shards: int) -> dict[object, int]:
    """Shard of each item: largest first, each to the shard with the fewest bytes; ties by key and number."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for key, size in sorted(sizes, key=lambda item: (-item[1], str(item[0]))):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        placed[key] = shard
    return placed


def assign_shards(
    documents: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text", row_bytes: int = 8, grain: int = 500
) -> DataFrame:
    """Put every document into a shard; equal texts share one.

    Returns ``id_column``, ``size`` (UTF-8 bytes of the text plus ``row_bytes``),
    ``text_crc32``, ``shard`` and ``slot``, the place in the shard counted from 0
    without gaps.  A null text counts as an empty one.  Groups above
    1 / ``grain`` of a shard are placed singly, so at most ``shards * grain`` of
    them exist; the rest lie in as many pools.  A group larger than a fair shard
    still stays whole and fills its shard alone.  Repeated rows and ids each get
    a slot; other columns are not read.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    # Texts whose hashes collide share a shard without need, which does no harm.
    rows = documents.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    ).checkpoint()

    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    pools = shards * grain
    single = F.col("bytes") * F.lit(pools) > F.lit(total)
    pool = F.pmod(F.xxhash64("group"), F.lit(pools))
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    items = groups.groupBy(F.when(single, F.col("group")).alias("group"), F.when(~single, pool).alias("pool")).agg(F.sum("bytes").alias("bytes")).collect()
    placed = least_loaded((((i["group"], i["pool"]), i["bytes"]) for i in items), shards)

    singles = [(group, shard) for (group, _), shard in placed.items() if group is not None]
    pooled = [(number, shard) for (_, number), shard in placed.items() if number is not None]
    singles = spark.createDataFrame(singles, "group long, single_shard int")
    pooled = spark.createDataFrame(pooled, "pool long, pool_shard int")
    sharded = (
        rows.join(F.broadcast(singles), "group", "left")
        .withColumn("pool", pool)
        .join(F.broadcast(pooled), "pool", "left")
        .select("id", "size", "text_crc32", F.coalesce("single_shard", "pool_shard").alias("shard"))
    )

    # Slots: numbered inside many parts of a shard, then moved past the parts before.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sharded = sharded.withColumn("part", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(parts)).cast("int"))
    # One row per shard and part, with the rows before it.
    before = sharded.groupBy("shard", "part").count().selectExpr(
        "shard", "part", "sum(count) OVER (PARTITION BY shard ORDER BY part) - count AS before"
    )
    numbered = sharded.selectExpr("*", "row_number() OVER (PARTITION BY shard, part ORDER BY id, text_crc32, size) AS place")
    return numbered.join(F.broadcast(before), ["shard", "part"]).select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
