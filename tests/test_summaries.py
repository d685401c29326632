"""Summary tables against their reference SQL, on regular and odd rows."""

from __future__ import annotations

import pytest

from strandline.plans import summaries
from tests.conftest import assert_matches_sql

JOBS = [
    (summaries.per_read_quality_summary, summaries.READ_SUMMARY_SQL),
    (summaries.timing_speedup, summaries.TIMING_SPEEDUP_SQL),
    (summaries.protein_coverage, summaries.PROTEIN_COVERAGE_SQL),
    (summaries.family_cooccurrence, summaries.FAMILY_COOCCURRENCE_SQL),
    (summaries.protein_function_table, summaries.PROTEIN_FUNCTION_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, folder), folder, sql)
