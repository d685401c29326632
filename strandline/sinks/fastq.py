"""FASTQ text outputs, one folder per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Record numbers of one text part; a longer file is written as several ordered parts by several tasks.
RECORDS_PER_PART = 10_000_000


def write_fastq(records: DataFrame, path: str, records_per_part: int = RECORDS_PER_PART) -> None:
    """Write every ``source_file`` as FASTQ text in ``record_no`` order.

    ``records`` holds ``source_file, record_no, header, bases, separator, quality``.  The text
    lies below ``<path>/source_file=<full path>/part=<number>/``; the parts of a file follow each
    other by name, so :func:`strandline.sources.fastq.open_fastq` reads them as one file.  A NULL
    field ends its record, which only the last record of a file may have.
    """
    part = F.format_string("p%08d", F.floor(F.col("record_no") / records_per_part))
    lines = records.select("source_file", part.alias("part"), "record_no", F.concat_ws("\n", "header", "bases", "separator", "quality").alias("value"))
    ordered = lines.repartition("source_file", "part").sortWithinPartitions("source_file", "part", "record_no")
    ordered.select("source_file", "part", "value").write.mode("errorifexists").partitionBy("source_file", "part").text(path)
