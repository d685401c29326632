"""Packed images, repeatable jitter, exact-size sampling, splits, bags and batches."""

from __future__ import annotations

import math

import pytest

from strandline.operators import images, sampling
from strandline.plans import digits as plans
from strandline.sources.images import read_fixed_width
from tests.conftest import assert_matches_sql


@pytest.fixture(scope="module")
def twenty(spark):
    """Twenty made-up records, each the bytes 0..71."""
    rows = [(i, bytes(range(72))) for i in range(20)]
    return spark.createDataFrame(rows, "record_no bigint, pixels binary")


def test_decoding_and_dequantising(twenty):
    imgs = images.packed_images(twenty).orderBy("id").collect()
    assert imgs[0].pixels[:6] == [0, 0, 0, 1, 0, 2] and imgs[0].pixels[-2:] == [4, 7]
    assert [r.label for r in imgs] == [i % 10 for i in range(20)]
    feats = images.image_features(twenty).orderBy("id").collect()
    for r, img in zip(feats, imgs):
        assert [math.floor(16 * f) for f in r.features] == img.pixels


def test_short_records_are_dropped(spark):
    df = spark.createDataFrame([(0, bytes(72)), (1, bytes(71))], "record_no bigint, pixels binary")
    assert [r.id for r in images.packed_images(df).collect()] == [0]


def test_fixed_width_source_splits_on_record_bounds(spark, tmp_path):
    path = tmp_path / "d.bin"
    path.write_bytes(b"".join(bytes([i]) * 72 for i in range(25)) + b"\x01" * 10)
    rows = read_fixed_width(spark, str(path), 72, records_per_partition=4).collect()
    assert sorted(r.record_no for r in rows) == list(range(25))
    assert all(r.record == bytes([r.record_no]) * 72 for r in rows)


def test_sizes_on_twenty_records(twenty):
    labelled = images.whole_records(twenty).select("id", "label")
    sample = sampling.sample_instances(labelled, num=10).collect()
    assert sorted(r.label for r in sample) == list(range(10))
    split = sampling.train_test_split(labelled, 0.8).collect()
    assert sum(r.split == "train" for r in split) == 16
    train = labelled.join(sampling.train_test_split(labelled, 0.8).filter("split = 'train'").select("id"), "id")
    bags = sampling.bootstrap_bags(train, bag_count=3, bag_size=20).collect()
    for b in (1, 2, 3):
        assert sum(r.weight for r in bags if r.bag_id == b) == 20
    batches = sampling.shuffled_batches(train, batch_size=8, epochs=2).collect()
    for e in (1, 2):
        sizes = [sum(1 for r in batches if r.epoch == e and r.batch == k) for k in range(2)]
        assert sizes == [8, 8]


def test_split_ignores_partitioning(spark, sf001):
    labelled = plans.labelled_rows(spark, sf001)
    one = sorted(sampling.train_test_split(labelled.repartition(1), 0.7).collect())
    many = sorted(sampling.train_test_split(labelled.repartition(13), 0.7).collect())
    assert one == many


def test_bags_and_batches_ignore_partitioning(spark, sf001):
    train = plans.training_rows(spark, sf001)
    bags = [sorted(sampling.bootstrap_bags(train.repartition(p), 3, 200).collect()) for p in (1, 9)]
    assert bags[0] == bags[1]
    batches = [sorted(sampling.shuffled_batches(train.repartition(p), 16, 2).collect()) for p in (1, 9)]
    assert batches[0] == batches[1]
    sample = [sorted(sampling.sample_instances(plans.labelled_rows(spark, sf001).repartition(p), 100).collect()) for p in (1, 9)]
    assert sample[0] == sample[1] and len(sample[0]) == 100


def test_segments_have_radius_below_sqrt3(spark, sf001):
    pts = plans.generate_segments(spark, sf001).collect()
    assert all(math.hypot(*r.features) < math.sqrt(3) for r in pts)
    noisy = plans.generate_segments(spark, sf001, noise=0.1).collect()
    assert [r.label for r in noisy] == [r.label for r in pts]


@pytest.mark.parametrize(
    "job, sql",
    [
        (plans.packed_images, plans.PACKED_IMAGES_SQL),
        (plans.dequantize_pixels, plans.DEQUANTIZED_FEATURES_SQL),
        (plans.encode_labels, plans.ONE_HOT_LABELS_SQL),
        (plans.instance_stats, plans.INSTANCE_STATS_SQL),
        (plans.train_test_split, plans.TRAIN_TEST_SPLIT_SQL),
        (plans.train_validation_test_split, plans.TRAIN_VALIDATION_TEST_SPLIT_SQL),
        (plans.sample_instances, plans.SAMPLE_INSTANCES_SQL),
        (plans.bootstrap_bags, plans.BOOTSTRAP_BAGS_SQL),
        (plans.shuffled_batches, plans.SHUFFLED_BATCHES_SQL),
        (plans.generate_segments, plans.GENERATED_SEGMENTS_SQL),
    ],
)
def test_jobs_match_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_places_by_id_with_gaps_and_without_rows(spark):
    ids = [*range(1000), 10**15]
    rows = spark.createDataFrame([(i,) for i in ids], "id bigint")
    indexed, _ = sampling.index_by_key(rows)
    assert sorted((r["id"], r["index"]) for r in indexed.collect()) == [(i, n) for n, i in enumerate(ids)]
    assert sampling.index_by_key(rows.limit(0))[0].count() == 0
