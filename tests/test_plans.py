"""Physical plans keep their shape: pushed filters, pruned columns, few exchanges."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from strandline.plans import annotations, digits
from strandline.plans.annotations import physical_plan
from strandline.sources.fastq import read_fastq_records


def _exchanges(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.M))


def test_question_reads_one_column_with_pushed_filters(spark, sf001):
    plan = physical_plan(annotations.top_accessions(spark, sf001))
    assert "ReadSchema: struct<interpro_accession:string>" in plan
    assert "PushedFilters: [IsNotNull(interpro_accession), Not(EqualTo(interpro_accession,-))]" in plan
    assert "TakeOrderedAndProject" in plan
    assert _exchanges(plan) == 1


def test_text_scan_joins_records_in_the_task(spark, tmp_path):
    path = tmp_path / "r.fastq"
    path.write_text("@a\nAC\n+\nII\n@b\nAC\n+\n!!\n")
    plan = physical_plan(read_fastq_records(spark, str(path)))
    assert "BroadcastHashJoin" in plan and "MapInArrow" in plan


def test_split_uses_a_broadcast_bucket_table(spark, sf001):
    plan = physical_plan(digits.train_test_split(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "Exchange SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_coverage_length_checks_reach_the_scan(spark, sf001):
    plan = physical_plan(annotations.filter_coverage(spark, sf001).select(F.col("coverage")))
    assert "IsNotNull(sequence_length)" in plan and "Not(EqualTo(sequence_length,0))" in plan
