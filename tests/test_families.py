"""Family clusters and enriched GO terms against reference SQL, plain searches and exact sums."""

from __future__ import annotations

import random
from fractions import Fraction
from math import comb

import pytest

from strandline.functions.hypergeometric import at_least
from strandline.operators.graph import connected_components
from strandline.plans import families
from tests.conftest import assert_matches_sql

JOBS = [
    (families.family_clusters, families.FAMILY_CLUSTERS_SQL),
    (families.go_term_enrichment, families.GO_TERM_ENRICHMENT_SQL),
    (families.domain_architectures, families.DOMAIN_ARCHITECTURES_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(2)
    chain = list(range(60))
    draw.shuffle(chain)
    links = [*zip(chain[:-1], chain[1:]), *((100, i) for i in range(101, 140)), (7, 7), (200, 201), (201, 200), (202, 201), (300, 300)]
    want = {i: 0 for i in range(60)} | {i: 100 for i in range(100, 140)} | {i: 200 for i in range(200, 203)}
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == want and len(rows) == len(want)
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_tail_against_exact_sums():
    draw = random.Random(5)
    for _ in range(400):
        total = draw.randint(1, 60)
        marked, drawn = draw.randint(0, total), draw.randint(0, total)
        found = draw.randint(0, min(marked, drawn) + 1)
        exact = sum(Fraction(comb(marked, k) * comb(total - marked, drawn - k), comb(total, drawn)) for k in range(found, min(marked, drawn) + 1))
        assert at_least(found, total, marked, drawn) == pytest.approx(float(exact), rel=1e-9, abs=1e-13)


def test_tail_of_large_tables():
    """Half of ten million marked and drawn: the two halves of a symmetric distribution, and far tails."""
    n = 10_000_000
    assert at_least(n // 4 + 1, n, n // 2, n // 2) + at_least(n // 4, n, n // 2, n // 2) == pytest.approx(1, abs=1e-6)
    assert at_least(n // 4 - 20_000, n, n // 2, n // 2) == pytest.approx(1)
    assert at_least(n // 2, n, n // 2, n // 2) == 0
