"""Fixed-width binary records, such as packed 12x12 digit images of 72 bytes.

A Python data source plans one input partition per range of whole records, so a
large file is read in parallel and no record is cut between partitions.  A
short record at the end of a file is not emitted.  Small files share a partition.
Files are opened through ``pyarrow.fs``, which reads local, HDFS and object-store
paths alike.

A record's number is its place in its file.  Where numbers have gaps or a data set
has several files, the hidden file ``_NAME.numbers`` beside ``NAME`` lists them as
little-endian 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from strandline.session import ship_package

RECORD_SCHEMA = "source_file string, record_no bigint, record binary"
# Default number of whole records per input partition (72 MiB of 72-byte records).
DEFAULT_RECORDS_PER_PARTITION = 1 << 20


def _filesystem(uri: str):
    import pyarrow.fs as pafs

    if "://" not in uri:
        uri = "file://" + (uri[len("file:"):] if uri.startswith("file:") else uri)
    return pafs.FileSystem.from_uri(uri)


def numbers_path(path: str) -> str:
    """Where the record numbers of a file are listed, if they are."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/_{name}.numbers"


class RecordRanges(InputPartition):
    """Ranges ``(file, first, count)``: records ``first .. first + count - 1`` of each file."""

    def __init__(self, ranges: list[tuple[str, int, int]]):
        super().__init__(ranges)
        self.ranges = ranges


class FixedWidthReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.paths = [p for p in options["path"].split(",") if p]
        self.record_length = int(options.get("recordLength", "72"))
        self.per_partition = int(options.get("recordsPerPartition", str(DEFAULT_RECORDS_PER_PARTITION)))

    def _files(self) -> list[tuple[str, int]]:
        import pyarrow.fs as pafs

        found = []
        for path in self.paths:
            fs, root = _filesystem(path)
            info = fs.get_file_info(root)
            if info.type == pafs.FileType.Directory:
                infos = fs.get_file_info(pafs.FileSelector(root, recursive=True))
                for item in infos:
                    name = item.path.rsplit("/", 1)[-1]
                    if item.type == pafs.FileType.File and not name.startswith((".", "_")):
                        found.append((path.rstrip("/") + item.path[len(root.rstrip("/")):], item.size))
            elif info.type == pafs.FileType.File:
                found.append((path, info.size))
        return sorted(found)

    def partitions(self) -> list[InputPartition]:
        parts, ranges, room = [], [], self.per_partition
        for uri, size in self._files():
            whole, first = size // self.record_length, 0
            while first < whole:
                count = min(room, whole - first)
                ranges.append((uri, first, count))
                first, room = first + count, room - count
                if not room:
                    parts.append(RecordRanges(ranges))
                    ranges, room = [], self.per_partition
        return parts + [RecordRanges(ranges)] if ranges else parts

    def read(self, partition: RecordRanges) -> Iterator:
        for uri, first, count in partition.ranges:
            yield self._batch(uri, first, count)

    def _batch(self, uri: str, first: int, count: int):
        import numpy as np
        import pyarrow as pa
        import pyarrow.fs as pafs

        fs, path = _filesystem(uri)
        width = self.record_length
        with fs.open_input_file(path) as fh:
            data = fh.read_at(count * width, first * width)
        n = len(data) // width
        numbers = np.arange(first, first + n, dtype=np.int64)
        if fs.get_file_info(numbers_path(path)).type == pafs.FileType.File:
            with fs.open_input_file(numbers_path(path)) as fh:
                numbers = np.frombuffer(fh.read_at(n * 8, first * 8), "<i8")
        offsets = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32))
        records = pa.BinaryArray.from_buffers(pa.binary(), n, [None, offsets.buffers()[1], pa.py_buffer(data[: n * width])])
        return pa.RecordBatch.from_arrays([pa.array([uri] * n, pa.string()), pa.array(numbers), records], names=["source_file", "record_no", "record"])


class FixedWidthRecords(DataSource):
    """``spark.read.format("fixed_width_records").option("recordLength", 72).load(path)``."""

    @classmethod
    def name(cls) -> str:
        return "fixed_width_records"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FixedWidthReader(self.options)


def read_fixed_width(spark: SparkSession, path: str, record_length: int = 72, records_per_partition: int | None = None) -> DataFrame:
    """Whole records of one or more files: ``source_file, record_no, record``."""
    ship_package(spark)
    spark.dataSource.register(FixedWidthRecords)
    reader = spark.read.format("fixed_width_records").option("recordLength", str(record_length))
    if records_per_partition:
        reader = reader.option("recordsPerPartition", str(records_per_partition))
    return reader.load(path)
