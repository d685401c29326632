"""Run summaries, trimming and paired-end files against their reference SQL, and the files that they write."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strandline.plans import reads
from strandline.sinks.fastq import write_fastq
from strandline.sources.fastq import read_fastq_records
from tests.conftest import assert_matches_sql

JOBS = [
    (reads.sequencing_run_summary, reads.RUN_SUMMARY_SQL),
    (reads.trim_fastq, reads.TRIMMED_READS_SQL),
    (reads.repair_read_pairs, reads.READ_PAIRS_SQL),
    (reads.overrepresented_sequences, reads.OVERREPRESENTED_SQL),
]
RECORD = "source_file string, record_no bigint, header string, bases string, separator string, quality string"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_trimmed_files_read_back_in_order(spark, odd, tmp_path):
    want = reads.trim_fastq(spark, odd, output_dir=str(tmp_path / "out")).orderBy("source_file", "record_no").collect()
    back = read_fastq_records(spark, str(tmp_path / "out"), source=F.col("source_file"))
    got = back.orderBy("source_file", "record_no").collect()
    assert [(r.source_file, r.bases, r.quality) for r in got] == [(r.source_file, r.bases, r.quality) for r in want]


def test_parts_of_a_file_read_as_one(spark, tmp_path):
    rows = [("/a/x.fastq", i, f"@r{i}", "AC", "+", "II") for i in range(25)] + [("/a/x.fastq", 25, "@cut", "AC", "+", None)]
    rows += [("/b/x.fastq", 7, "@other", "A", "+", "@")]
    write_fastq(spark.createDataFrame(rows, RECORD), str(tmp_path / "out"), records_per_part=4)
    back = read_fastq_records(spark, str(tmp_path / "out"), source=F.col("source_file")).collect()
    assert sorted(map(tuple, back), key=lambda r: r[:2]) == rows[:-1] + [("/b/x.fastq", 0, "@other", "A", "+", "@")]


def test_mates_are_written_at_the_same_position(spark, tmp_path):
    # Made-up reads: the second file is in another order, has a repeated read and lacks one.
    first = [("/l_R1.fastq", i, f"@{n}/1", "AC", "+", "II") for i, n in enumerate("abcda")]
    second = [("/l_R2.fastq", i, f"@{n}/2", "GT", "+", "II") for i, n in enumerate("dbaea")]
    spark.createDataFrame(first + second + [("/l_R2.fastq", 9, "bad", "A", "+", "I")], RECORD).write.parquet(str(tmp_path / "paired_reads.parquet"))
    pairs = reads.repair_read_pairs(spark, str(tmp_path), str(tmp_path / "out"))
    assert {tuple(r)[1:] for r in pairs.collect()} == {("a", 1, 0, 2), ("a", 2, 4, 4), ("b", 1, 1, 1), ("c", 1, 2, None), ("d", 1, 3, 0), ("e", 1, None, 3)}
    files: dict[str, list[str]] = {}
    for r in read_fastq_records(spark, str(tmp_path / "out" / "reads"), source=F.col("source_file")).orderBy("record_no").collect():
        files.setdefault(r.source_file, []).append(r.header)
    assert files == {
        "/l_R1.fastq": ["@a/1", "@b/1", "@d/1", "@a/1"],
        "/l_R2.fastq": ["@a/2", "@b/2", "@d/2", "@a/2"],
        "/l_R1.unpaired.fastq": ["@c/1"],
        "/l_R2.unpaired.fastq": ["@e/2"],
    }
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "out" / "invalid")).collect()] == [("/l_R2.fastq", 9, "header")]


def _merged(one, two, least=20):
    """The longest overlap by trying every length, one character at a time."""
    bases, quality = one
    partner = dict(zip("ACGTacgt", "TGCAtgca"))
    other, other_quality = "".join(partner.get(x, x) for x in reversed(two[0])), two[1][::-1]
    for n in range(min(len(bases), len(other)), least - 1, -1):
        cut = len(bases) - n
        if 10 * sum(a.upper() != b.upper() for a, b in zip(bases[cut:], other[:n])) <= n:
            picked = [(a, x) if x >= y else (b, y) for a, x, b, y in zip(bases[cut:], quality[cut:], other, other_quality)]
            return n, bases[:cut] + "".join(p[0] for p in picked) + other[n:], quality[:cut] + "".join(p[1] for p in picked) + other_quality[n:]
    return 0, None, None


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_merged_pairs_match_a_plain_search(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    rows = reads.merge_read_pairs(spark, folder, output_dir=str(tmp_path / "out")).collect()
    pairs = reads.read_pairs(spark.read.parquet(f"{folder}/paired_reads.parquet"), ("bases", "quality")).filter("r1 IS NOT NULL AND r2 IS NOT NULL")
    want = {tuple(r[:3]): _merged(r.r1[1:], r.r2[1:]) for r in pairs.collect()}
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == want and len(rows) == len(want)
    files = read_fastq_records(spark, str(tmp_path / "out" / "reads"), source=F.col("source_file")).groupBy("source_file").count().collect()
    size = lambda ending: sum(r["count"] for r in files if r.source_file.endswith(ending))
    apart = sum(n == 0 for n, _, _ in want.values())
    assert (size(".merged.fastq"), size("_R1.unmerged.fastq"), size("_R2.unmerged.fastq")) == (len(want) - apart, apart, apart)


def test_planted_overlaps_are_found(spark, tmp_path):
    # Made-up fragments of 200 to 396 bases, read for 200 bases from both ends.
    import random

    draw = random.Random(8)
    partner = str.maketrans("ACGT", "TGCA")
    rows, want = [], {}
    for i, size in enumerate(range(200, 400, 4)):
        fragment = "".join(draw.choices("ACGT", k=size))
        for k, read in ((1, fragment[:200]), (2, fragment.translate(partner)[::-1][:200])):
            rows.append((f"/l_R{k}.fastq", i, f"@r{i}", read, "+", "I" * len(read)))
        want[f"r{i}"] = (400 - size, fragment) if 400 - size >= 20 else (0, None)
    spark.createDataFrame(rows, RECORD).write.parquet(str(tmp_path / "paired_reads.parquet"))
    found = reads.merge_read_pairs(spark, str(tmp_path)).collect()
    assert {r.read_id: (r.overlap, r.bases) for r in found} == want
