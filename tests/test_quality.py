"""Read validation, text assembly across splits, and quality profiles."""

from __future__ import annotations

import os
import re
import tracemalloc

import pyarrow as pa
import pytest

from strandline.operators import quality as q
from strandline.plans.annotations import physical_plan
from strandline.sources.fastq import read_fastq_records

RECORD_SCHEMA = "source_file string, record_no bigint, header string, bases string, separator string, quality string"

# Three made-up reads: unequal lengths, zero scores, quality lines starting with '@' and '+'.
FASTQ_TEXT = "@r1/1\nACGTA\n+\nII5!!\n@r2/1\nACG\n+\n@5+\n@r3/1\nACGT\n+\n+!I5\n"


def _records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_profile_of_three_reads(spark):
    rows = [("f", 0, "@r1/1", "ACGTA", "+", "II5!!"), ("f", 1, "@r2/1", "ACG", "+", "@5+"), ("f", 2, "@r3/1", "ACGT", "+", "+!I5")]
    valid = q.valid_quality(_records(spark, rows))
    partials = {r.position: (r.score_sum, r.score_count) for r in q.quality_partials(valid).collect()}
    assert partials == {0: (81, 3), 1: (60, 3), 2: (70, 3), 3: (20, 2), 4: (0, 1)}
    profile = {r.position: round(r.mean_phred, 6) for r in q.quality_profile(valid).collect()}
    assert profile == {0: 27.0, 1: 20.0, 2: 23.333333, 3: 10.0, 4: 0.0}
    nonzero = {r.position: r.mean_phred_nonzero for r in q.quality_profile_nonzero(valid).collect()}
    assert [round(nonzero[p], 6) for p in range(4)] == [27.0, 30.0, 23.333333, 20.0]
    assert nonzero[4] is None


def test_read_quality_bins(spark):
    rows = [("f", 0, "@a", "ACGTA", "+", "II5!!"), ("f", 1, "@b", "ACG", "+", "@5+"), ("g", 0, "@c", "A", "+", "I")]
    bins = sorted(tuple(r) for r in q.read_quality_distribution(q.valid_quality(_records(spark, rows))).collect())
    assert bins == [("f", 20, 2), ("g", 40, 1)]


def test_lane_profile_splits_a_pooled_file(spark):
    rows = [("pool", 0, "@M1:FC7:1:11:5:6 1:N", "AC", "+", "II"), ("pool", 1, "@M1:FC7:2:11:5:6", "AC", "+", "!!"),
            ("pool", 2, "@odd-id", "A", "+", "5")]
    got = {(r.flowcell, r.lane, r.position): r.mean_phred for r in q.quality_profile_by_lane(_records(spark, rows)).collect()}
    assert got == {("FC7", "1", 0): 40.0, ("FC7", "1", 1): 40.0, ("FC7", "2", 0): 0.0, ("FC7", "2", 1): 0.0, (None, None, 0): 20.0}


def test_validation_rules_in_order(spark):
    # Made-up faulty records, one per rule, plus a valid CRLF record and a repeated copy.
    rows = [
        ("f", 0, "r0", "AC", "+", "II"),
        ("f", 1, "@r1", "AC", "-", "II"),
        ("f", 2, "@r2", "AC", "+", None),
        ("f", 3, "@r3", "AC", "+", "\r"),
        ("f", 4, "@r4", "ACG", "+", "II"),
        ("f", 5, "@r5", "ACG", "+", "I I"),
        ("f", 6, "@r6 comment\r", "AC\r", "+\r", "I#\r"),
        ("f", 6, "@r6 comment\r", "AC\r", "+\r", "I#\r"),
        ("f", 7, "@r7", "AC", "+", "Ié"),
    ]
    bad = {r.record_no: r.reason for r in q.quarantined_records(_records(spark, rows)).collect()}
    assert set(bad.values()) == set(q.RULES)
    assert bad == {0: "header", 1: "separator", 2: "missing_quality", 3: "empty_quality", 4: "length_mismatch",
                   5: "bad_character", 7: "bad_character"}
    valid = q.valid_records(_records(spark, rows)).collect()
    assert [(r.record_no, r.read_id, r.quality) for r in valid] == [(6, "r6", "I#")]


def _write(path, text, newline=""):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline=newline) as fh:
        fh.write(text)


@pytest.mark.parametrize("split_bytes", [17, 64, 1 << 20])
def test_text_records_survive_any_split(spark, tmp_path, split_bytes):
    many = "".join(f"@read{i}\nACGT\n+\n{'@+I!'[i % 4]}III\n" for i in range(300))
    _write(str(tmp_path / "a" / "x.fastq"), many)
    _write(str(tmp_path / "b" / "x.fastq"), FASTQ_TEXT.replace("\n", "\r\n").rstrip("\r\n"))
    _write(str(tmp_path / "c" / "empty.fastq"), "")
    _write(str(tmp_path / "d" / "cut.fastq"), "@r1\nAC\n+\nII\n@r2\nAC\n+\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        records = read_fastq_records(spark, str(tmp_path), recursiveFileLookup="true").cache()
        got = {(r.source_file.rsplit("/", 2)[-2], r.record_no): r for r in records.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sum(1 for k in got if k[0] == "a") == 300
    assert all(got[("a", i)].header == f"@read{i}" for i in range(300))
    assert got[("a", 1)].quality == "+III" and got[("a", 0)].quality == "@III"
    assert got[("b", 1)].quality == "@5+" and got[("b", 2)].quality == "+!I5"
    assert got[("d", 1)].quality is None
    bad = {k: r for k, r in got.items() if k[0] == "d"}
    assert len(bad) == 2
    profile = {
        (r.source_file.rsplit("/", 2)[-2], r.position): r.mean_phred
        for r in q.quality_profile(q.valid_quality(records, distinct=False)).collect()
    }
    assert round(profile[("b", 2)], 6) == 23.333333
    assert ("c", 0) not in profile


def test_gzipped_fastq_reads_like_plain_text(spark, tmp_path):
    import gzip

    folder = tmp_path / "gz"
    folder.mkdir()
    with gzip.open(folder / "reads.fastq.gz", "wt") as fh:
        fh.write(FASTQ_TEXT)
    records = read_fastq_records(spark, str(folder))
    got = sorted((r.record_no, r.header, r.quality) for r in records.collect())
    assert got == [(0, "@r1/1", "II5!!"), (1, "@r2/1", "@5+"), (2, "@r3/1", "+!I5")]


def test_line_separators_are_bad_characters(spark):
    """Made-up records whose quality ends in a character that patterns may take for a line end."""
    rows = [("f", i, "@r", "ACG", "+", "II" + end) for i, end in enumerate(["\u0085", "\u2028", "\u2029", "I"])]
    records = spark.createDataFrame(rows, "source_file string, record_no long, header string, bases string, separator string, quality string")
    assert [r.reason for r in q.checked_records(records).orderBy("record_no").collect()] == ["bad_character"] * 3 + [None]
    assert {r.mean_phred for r in q.quality_profile(q.valid_quality(records)).collect()} == {40.0}


def test_text_is_read_once_to_number_lines_and_once_per_use(spark, tmp_path):
    _write(str(tmp_path / "s.fastq"), FASTQ_TEXT)
    plan = physical_plan(read_fastq_records(spark, str(tmp_path)))
    assert len(set(re.findall(r"Scan text +\((\d+)\)", plan))) == 2


def test_batch_sums_do_not_grow_with_files_times_longest_read():
    files = [f"f{i}" for i in range(10_000)]
    batch = pa.RecordBatch.from_pydict({"source_file": files, "quality": ["I" * 100_000] + ["5!"] * 9_999})
    tracemalloc.start()
    sums = pa.Table.from_batches(q._position_sums(iter([batch]), ["source_file"])).to_pandas()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6
    assert len(sums) == 100_000 + 2 * 9_999
    assert set(sums[sums.source_file == "f0"].score_sum) == {40}
    assert sums[sums.source_file == "f9999"][["position", "score_sum", "nonzero_count"]].values.tolist() == [[0, 20, 1], [1, 0, 0]]
