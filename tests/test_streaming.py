"""The streaming profile equals the batch profile across a stop and restart."""

from __future__ import annotations


from strandline.operators import quality as q
from strandline.streaming.quality_stream import RECORD_SCHEMA, read_published_profile, run_available


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    # Made-up records; batch two repeats one record of batch one and adds new ones.
    first = [("f", 0, "@a", "ACG", "+", "II!"), ("f", 1, "@b", "AC", "+", "5I"), ("g", 0, "@c", "A", "+", "I")]
    second = [("f", 1, "@b", "AC", "+", "5I"), ("f", 2, "@d", "ACGT", "+", "IIII"), ("g", 1, "x", "A", "+", "I")]
    source, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    spark.createDataFrame(first, RECORD_SCHEMA).write.mode("append").parquet(source)
    run_available(spark, source, out, ckpt)
    spark.createDataFrame(second, RECORD_SCHEMA).write.mode("append").parquet(source)
    run_available(spark, source, out, ckpt)
    streamed = sorted(read_published_profile(spark, out).collect())
    everything = spark.createDataFrame(first + second, RECORD_SCHEMA)
    batch = sorted(q.quality_profile(q.valid_quality(everything)).collect())
    assert streamed == batch


def test_a_batch_published_before_a_crash_runs_again(spark, tmp_path):
    """Made-up record; the commit file of the batch is removed, as if the query had stopped before writing it."""
    source, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    spark.createDataFrame([("f", 0, "@a", "ACG", "+", "II!")], RECORD_SCHEMA).write.parquet(source)
    run_available(spark, source, out, ckpt)
    published = sorted(read_published_profile(spark, out).collect())
    for name in ("0", ".0.crc"):
        (tmp_path / "ckpt/commits" / name).unlink(missing_ok=True)
    run_available(spark, source, out, ckpt)
    assert sorted(read_published_profile(spark, out).collect()) == published
