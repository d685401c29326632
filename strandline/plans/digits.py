"""Digit-image data jobs over the stored ``digit_records`` table.

Each job returns a lazy DataFrame keyed by ``id`` (the record index).  Model
input features are the dequantised pixels with seed 42 unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.operators import images, sampling
from strandline.session import read_table
from strandline.sources.images import read_fixed_width


def digit_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "digit_records")


def features(spark: SparkSession, tables_dir: str, seed: int = 42, rows: DataFrame | None = None) -> DataFrame:
    """``id, features, label`` of every whole record, or of the ``id`` in ``rows`` with its other columns.

    Rows are chosen while the images are packed, so only chosen ones are expanded.

    Each image needs 144 hash draws; when the stored table has fewer splits
    than the cluster has cores, its (small, 72-byte) records are spread first
    so that the draws run on every core.
    """
    records = digit_records(spark, tables_dir)
    cores = spark.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < cores:
        records = records.repartition(cores)
    if rows is None:
        return images.image_features(records, seed)
    keep = tuple(c for c in rows.columns if c not in ("id", "label"))
    return images.image_features(records.join(rows.select(F.col("id").alias("record_no"), *keep), "record_no"), seed, keep=keep)


def labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, label`` of every whole record."""
    return images.whole_records(digit_records(spark, tables_dir)).select("id", "label")


def packed_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return images.packed_images(digit_records(spark, tables_dir))


def read_packed_images(spark: SparkSession, path: str, records_per_partition: int | None = None) -> DataFrame:
    """Decoded images of a packed binary file: ``id, pixels, label`` (a short final record is dropped)."""
    records = read_fixed_width(spark, path, images.RECORD_BYTES, records_per_partition)
    return images.packed_images(records, record_col="record")


def dequantize_pixels(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return features(spark, tables_dir, seed)


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return images.encode_labels(labelled_rows(spark, tables_dir))


def instance_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return images.instance_stats(features(spark, tables_dir))


def sample_instances(spark: SparkSession, tables_dir: str, num: int = 5000, seed: int = 42) -> DataFrame:
    return sampling.sample_instances(labelled_rows(spark, tables_dir), num, seed)


def train_test_split(spark: SparkSession, tables_dir: str, ratio: float = 0.8, seed: int = 42) -> DataFrame:
    return sampling.train_test_split(labelled_rows(spark, tables_dir), ratio, seed)


def train_validation_test_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return sampling.train_validation_test_split(labelled_rows(spark, tables_dir), 0.9, 0.05, seed)


def training_rows(spark: SparkSession, tables_dir: str, ratio: float = 0.8, seed: int = 42) -> DataFrame:
    split = sampling.train_test_split(labelled_rows(spark, tables_dir), ratio, seed)
    return split.filter(F.col("split") == "train").drop("split")


def bootstrap_bags(
    spark: SparkSession, tables_dir: str, bag_count: int = 4, bag_size: int = 0, seed: int = 42
) -> DataFrame:
    """Bags over the training rows; ``bag_size`` 0 means the row count before splitting."""
    rows = labelled_rows(spark, tables_dir)
    size = bag_size or rows.count()
    return sampling.bootstrap_bags(training_rows(spark, tables_dir, seed=seed), bag_count, size, seed)


def shuffled_batches(
    spark: SparkSession, tables_dir: str, batch_size: int = 32, epochs: int = 3, seed: int = 42
) -> DataFrame:
    return sampling.shuffled_batches(training_rows(spark, tables_dir, seed=seed), batch_size, epochs, seed)


def generate_segments(
    spark: SparkSession, tables_dir: str, classes: int = 4, noise: float = 0.0, seed: int = 42
) -> DataFrame:
    """One generated point per digit record id (all records, whatever their length)."""
    ids = digit_records(spark, tables_dir).select(F.col("record_no").alias("id"))
    return sampling.generate_segments(ids, classes, noise, seed)


# Reference SQL (DuckDB dialect, tables registered as views under their names).

# u(text): the first 13 hex digits of MD5(text) as an integer over 2^52.
_U = "(CAST(('0x' || substr(md5({text}), 1, 13)) AS BIGINT) / 4503599627370496.0)"
_WHOLE = "SELECT record_no AS id, pixels, CAST(record_no % 10 AS INTEGER) AS label FROM digit_records WHERE octet_length(pixels) = 72"
_PIXELS = "list_transform(range(144), lambda i: CAST(('0x' || substr(hex(pixels), CAST(i AS INTEGER) + 1, 1)) AS INTEGER))"

PACKED_IMAGES_SQL = f"SELECT id, {_PIXELS} AS pixels, label FROM ({_WHOLE})"

DEQUANTIZED_FEATURES_SQL = f"""
SELECT id, list_transform(range(144), lambda i:
    (CAST(('0x' || substr(hex(pixels), CAST(i AS INTEGER) + 1, 1)) AS INTEGER)
     + {_U.format(text="'42:pixel:' || id || ':' || i")}) / 16.0) AS features, label
FROM ({_WHOLE})
"""

ONE_HOT_LABELS_SQL = f"""
SELECT id, label, list_transform(range(10), lambda k: CASE WHEN k = label THEN 1.0 ELSE 0.0 END) AS one_hot
FROM ({_WHOLE})
"""

INSTANCE_STATS_SQL = f"""
SELECT id, list_avg(features) AS mean_feature, list_max(features) AS max_feature, list_min(features) AS min_feature
FROM ({DEQUANTIZED_FEATURES_SQL})
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT id, label, CASE WHEN row_number() OVER (ORDER BY u, id) - 1 < floor(count(*) OVER () * 0.8)
                       THEN 'train' ELSE 'test' END AS split
FROM (SELECT id, label, {_U.format(text="'42:split:' || id")} AS u FROM ({_WHOLE}))
"""

TRAIN_VALIDATION_TEST_SPLIT_SQL = f"""
SELECT id, label, CASE WHEN r < floor(n * 0.9) THEN 'train'
                       WHEN r < floor(n * 0.9) + floor(n * 0.05) THEN 'validation' ELSE 'test' END AS split
FROM (SELECT id, label, row_number() OVER (ORDER BY u, id) - 1 AS r, count(*) OVER () AS n
      FROM (SELECT id, label, {_U.format(text="'42:split:' || id")} AS u FROM ({_WHOLE})))
"""

SAMPLE_INSTANCES_SQL = f"""
WITH whole AS ({_WHOLE}),
blocks AS (SELECT id // 10 AS block FROM whole GROUP BY 1 HAVING count(*) = 10),
chosen AS (SELECT block FROM blocks ORDER BY {_U.format(text="'42:block:' || block")}, block LIMIT 500)
SELECT id, label FROM whole WHERE id // 10 IN (SELECT block FROM chosen)
ORDER BY {_U.format(text="'42:row:' || id")}, id LIMIT 5000
"""

_TRAIN = f"SELECT id, label FROM ({TRAIN_TEST_SPLIT_SQL}) WHERE split = 'train'"

BOOTSTRAP_BAGS_SQL = f"""
WITH train AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS row FROM ({_TRAIN})),
m AS (SELECT count(*) AS m FROM train),
n AS (SELECT count(*) AS n FROM ({_WHOLE})),
draws AS (
    SELECT b, j FROM range(1, 5) t(b), n, range(0, (SELECT n FROM n)) s(j)
),
picks AS (
    SELECT CAST(b AS INTEGER) AS bag_id, CAST(floor({_U.format(text="'42:bag:' || b || ':' || j")} * (SELECT m FROM m)) AS BIGINT) AS row
    FROM draws
)
SELECT bag_id, id, count(*) AS weight FROM picks JOIN train USING (row) GROUP BY bag_id, id
"""

SHUFFLED_BATCHES_SQL = f"""
SELECT CAST(epoch AS INTEGER) AS epoch, id,
       CAST(floor((row_number() OVER (PARTITION BY epoch ORDER BY u, id) - 1) / 32) AS INTEGER) AS batch
FROM (SELECT e.epoch, t.id, {_U.format(text="'42:batch:' || e.epoch || ':' || t.id")} AS u
      FROM ({_TRAIN}) t, range(1, 4) e(epoch))
"""

GENERATED_SEGMENTS_SQL = f"""
SELECT id, [sqrt(3 * a) * cos(2 * pi() * b), sqrt(3 * a) * sin(2 * pi() * b)] AS features,
       CAST(floor(b * 4) AS INTEGER) AS label
FROM (SELECT record_no AS id, {_U.format(text="'42:radius:' || record_no")} AS a,
             {_U.format(text="'42:angle:' || record_no")} AS b FROM digit_records)
"""
