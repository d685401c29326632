"""Repeatable sampling, splitting, bootstrapping and batching with exact sizes.

Random draws use ``u(seed:purpose:keys)`` from :mod:`strandline.functions.hashing`,
so every row draws the same number under any partitioning.  Exact sizes need
each row's position in a total order.  A global ``row_number`` would run in one
task, so :func:`order_index` instead cuts the order into buckets (a column that
grows with the order key), numbers rows inside each bucket with a window
partitioned by bucket, and adds the running row count of the earlier buckets.
The bucket table has a fixed, small number of rows and is broadcast.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.hashing import uniform


def bucket_count(df: DataFrame, per_partition: int = 4) -> int:
    """Buckets for :func:`order_index`: a few per shuffle partition."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, partitions * per_partition)


def order_index(
    df: DataFrame, order: list[Column], bucket: Column, groups: tuple[str, ...] = (), name: str = "index"
) -> tuple[DataFrame, DataFrame]:
    """Add ``name``, the 0-based position of each row in ``order`` within ``groups``.

    ``bucket`` must never decrease along ``order`` (for instance ``floor(u * B)``
    when ordering by ``u``).  Returns the indexed rows and the per-group row
    counts ``(*groups, n)``.
    """
    tagged = df.withColumn("_bucket", bucket.cast("long"))
    counts = tagged.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n")).cache()
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    local = tagged.withColumn("_local", F.row_number().over(inside) - F.lit(1))
    indexed = local.join(F.broadcast(offsets), [*groups, "_bucket"]).select(
        *df.columns, (F.col("_offset") + F.col("_local")).alias(name)
    )
    totals = counts.groupBy(*groups).agg(F.sum("_n").alias("n"))
    return indexed, totals


def index_by_uniform(
    df: DataFrame, u: Column, tie: str = "id", groups: tuple[str, ...] = (), name: str = "index"
) -> tuple[DataFrame, DataFrame]:
    """Position of each row when ordered by ``u`` (in [0, 1)), ties by ``tie``."""
    buckets = bucket_count(df)
    with_u = df.withColumn("_u", u)
    indexed, totals = order_index(
        with_u, [F.col("_u"), F.col(tie)], F.floor(F.col("_u") * F.lit(buckets)), groups, name
    )
    return indexed.drop("_u"), totals


def index_by_key(df: DataFrame, key: str = "id", name: str = "index") -> tuple[DataFrame, DataFrame]:
    """Position of each row in ascending ``key`` order (integer key).

    Buckets are cut at approximate quantiles, so they stay even when ids lie far apart.
    """
    buckets = bucket_count(df)
    cuts = sorted(set(df.approxQuantile(key, [k / buckets for k in range(1, buckets)], 0.25 / buckets)))
    bucketizer = Bucketizer(splits=[-math.inf, *(cuts or [0.0]), math.inf], inputCol=key, outputCol="_range", handleInvalid="skip")
    indexed, totals = order_index(bucketizer.transform(df), [F.col(key)], F.col("_range"), (), name)
    return indexed.drop("_range"), totals


def _total(totals: DataFrame) -> int:
    row = totals.agg(F.sum("n")).first()
    return int(row[0] or 0)


def train_test_split(df: DataFrame, ratio: float = 0.8, seed: int = 42) -> DataFrame:
    """Exactly ``floor(n * ratio)`` rows ``'train'`` and the rest ``'test'``, by ``u('seed:split:id')``."""
    if not 0 < ratio < 1:
        raise ValueError("ratio must lie in (0, 1)")
    indexed, totals = index_by_uniform(df, uniform(seed, "split", F.col("id")))
    n_train = math.floor(_total(totals) * ratio)
    return indexed.withColumn("split", F.when(F.col("index") < n_train, "train").otherwise("test")).drop("index")


def train_validation_test_split(df: DataFrame, train: float = 0.9, validation: float = 0.05, seed: int = 42) -> DataFrame:
    """Slices of ``floor(train n)`` and ``floor(validation n)`` rows; test takes the rest."""
    if not (0 < train < 1 and 0 <= validation < 1 and train + validation <= 1):
        raise ValueError("shares must lie in (0, 1) and sum to at most 1")
    indexed, totals = index_by_uniform(df, uniform(seed, "split", F.col("id")))
    n = _total(totals)
    cut1 = math.floor(n * train)
    cut2 = cut1 + math.floor(n * validation)
    split = F.when(F.col("index") < cut1, "train").when(F.col("index") < cut2, "validation").otherwise("test")
    return indexed.withColumn("split", split).drop("index")


def sample_instances(records: DataFrame, num: int = 5000, seed: int = 42, block_size: int = 10) -> DataFrame:
    """A class-balanced sample: whole blocks of ten records first, then ``num`` of their rows.

    ``records`` holds ``id`` and ``label`` of whole records.  Complete blocks
    (``id div 10`` with all ten records present) are ranked by
    ``u('seed:block:B')``; the first ``ceil(num / 10)`` are kept, and among
    their records the ``num`` with the smallest ``u('seed:row:id')``.
    """
    if num <= 0:
        raise ValueError("num must be positive")
    blocks = records.groupBy(F.floor(F.col("id") / block_size).alias("block")).agg(F.count(F.lit(1)).alias("k"))
    complete = blocks.filter(F.col("k") == block_size).select("block")
    ranked_blocks, _ = index_by_uniform(complete, uniform(seed, "block", F.col("block")), tie="block")
    chosen = ranked_blocks.filter(F.col("index") < math.ceil(num / block_size)).select("block")
    rows = records.withColumn("block", F.floor(F.col("id") / block_size)).join(chosen, "block", "left_semi").drop("block")
    ranked_rows, _ = index_by_uniform(rows, uniform(seed, "row", F.col("id")))
    return ranked_rows.filter(F.col("index") < num).drop("index")


def bootstrap_bags(train: DataFrame, bag_count: int = 4, bag_size: int = 100, seed: int = 42) -> DataFrame:
    """``bag_count`` bags of exactly ``bag_size`` draws with replacement: ``bag_id, id, weight``.

    Training rows are numbered ``0..m-1`` by id; draw ``j`` of bag ``b`` picks
    row ``floor(u('seed:bag:b:j') * m)``.  ``weight`` counts the draws.
    """
    if bag_count <= 0 or bag_size <= 0:
        raise ValueError("bag_count and bag_size must be positive")
    numbered, totals = index_by_key(train.select("id"), "id", "row")
    m = _total(totals)
    if m == 0:
        raise ValueError("no training rows to draw from")
    spark = train.sparkSession
    draws = spark.range(bag_count * bag_size).select(
        (F.col("id") / bag_size).cast("int").alias("_b"), (F.col("id") % bag_size).alias("_j")
    )
    draws = draws.select(
        (F.col("_b") + 1).alias("bag_id"),
        F.floor(uniform(seed, "bag", F.col("_b") + 1, F.col("_j")) * F.lit(m)).cast("long").alias("row"),
    )
    weights = draws.groupBy("bag_id", "row").agg(F.count(F.lit(1)).alias("weight"))
    return weights.join(numbered, "row").select(F.col("bag_id").cast("int"), "id", "weight")


def shuffled_batches(train: DataFrame, batch_size: int = 32, epochs: int = 3, seed: int = 42) -> DataFrame:
    """Per epoch, rows ordered by ``u('seed:batch:epoch:id')`` and cut into batches of ``batch_size``."""
    if batch_size <= 0 or epochs <= 0:
        raise ValueError("batch_size and epochs must be positive")
    per_epoch = train.select("id", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    indexed, _ = index_by_uniform(per_epoch, uniform(seed, "batch", F.col("epoch"), F.col("id")), groups=("epoch",))
    return indexed.select(
        F.col("epoch").cast("int"), "id", F.floor(F.col("index") / F.lit(batch_size)).cast("int").alias("batch")
    )


def generate_segments(ids: DataFrame, classes: int = 4, noise: float = 0.0, seed: int = 42) -> DataFrame:
    """A labelled 2-D set of circular sectors, one point per ``id``.

    With ``a = u('seed:radius:id')`` and ``b = u('seed:angle:id')`` the point
    lies at radius ``sqrt(3a)`` and angle ``2 pi b``, labelled ``floor(b * classes)``.
    Noise, when positive, is Gaussian (Box-Muller on two more draws) and is
    added after labelling.
    """
    a = uniform(seed, "radius", F.col("id"))
    b = uniform(seed, "angle", F.col("id"))
    r = F.sqrt(F.lit(3.0) * a)
    angle = F.lit(2 * math.pi) * b
    x, y = r * F.cos(angle), r * F.sin(angle)
    if noise > 0:
        u1 = F.lit(1.0) - uniform(seed, "noise", F.col("id"), F.lit(0))
        u2 = uniform(seed, "noise", F.col("id"), F.lit(1))
        radius = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.lit(float(noise))
        x = x + radius * F.cos(F.lit(2 * math.pi) * u2)
        y = y + radius * F.sin(F.lit(2 * math.pi) * u2)
    return ids.select("id", F.array(x, y).alias("features"), F.floor(b * F.lit(classes)).cast("int").alias("label"))
