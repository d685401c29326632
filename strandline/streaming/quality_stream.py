"""Per-file quality profiles kept current while FASTQ records arrive.

The stream reads record files (Parquet with the record-table columns) from a
folder as they appear.  Validation is stateless; repeated records are dropped
with a streaming ``dropDuplicates`` on ``(source_file, record_no)`` whose keys
live in the state store; the profile is a streaming aggregation of partial
sums and counts per file and position.  After every micro-batch the whole
profile (one row per file and position, so small) is published as a new
folder of its own below the output folder, and a marker row then names it;
readers take the newest marked one.  Progress and state are kept in the
checkpoint folder, so a stopped query restarted from it neither loses nor repeats
input.  A batch that runs again after a crash publishes a second, equal folder.

For very many records, set ``spark.sql.streaming.stateStore.providerClass``
to the RocksDB provider so that de-duplication keys spill to local disk
instead of executor memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strandline.operators import quality as q

RECORD_SCHEMA = "source_file string, record_no bigint, header string, bases string, separator string, quality string"


def profile_stream(records: DataFrame) -> DataFrame:
    """The streaming profile of a record stream: ``source_file, position, score_sum, score_count, mean_phred``."""
    valid = q.passing_records(records).select("source_file", "record_no", "quality")
    distinct = valid.dropDuplicates(["source_file", "record_no"])
    partials = q.quality_partials(distinct)
    return partials.withColumn("mean_phred", F.col("score_sum").cast("double") / F.col("score_count"))


def start_quality_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the profile stream over record files arriving in ``source_dir``.

    With ``available_now`` the query processes what is there and stops; run it
    again later (same checkpoint) to take up newly arrived files.  Otherwise it
    keeps running.  The published table at ``output_dir`` holds
    ``source_file, position, score_sum, score_count, mean_phred`` per batch
    folder (see :func:`read_published_profile`).
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    profile = profile_stream(reader.parquet(source_dir))

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch={batch_id:012d}-{uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(f"{output_dir.rstrip('/')}/{folder}")
        marker = batch.sparkSession.createDataFrame([(batch_id, folder)], "batch_id long, folder string")
        marker.write.mode("append").parquet(f"{output_dir.rstrip('/')}/_published")

    writer = (
        profile.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_available(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Process every file that has arrived so far, then stop."""
    query = start_quality_stream(spark, source_dir, output_dir, checkpoint_dir, True, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_published_profile(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest complete published profile: ``source_file, position, mean_phred``.

    A batch counts as published once its marker row is written, after its
    profile folder is complete.
    """
    root = output_dir.rstrip("/")
    latest = spark.read.parquet(f"{root}/_published").agg(F.max_by("folder", "batch_id")).first()[0]
    return spark.read.parquet(f"{root}/{latest}").select("source_file", "position", "mean_phred")
