"""Annotation reader, the ten questions and their options, and the report."""

from __future__ import annotations

import csv
import io
import os

import pytest

from strandline.operators import annotations as ops
from strandline.plans import annotations as plans
from strandline.sources.annotations import ANNOTATION_SCHEMA, read_annotations
from tests.conftest import assert_matches_sql

# Made-up annotation rows: protein, length, start, stop, accession, description, GO field.
SMALL = [
    ("P1", 100, 1, 96, "IPR1", "Kinase", "GO:1|GO:2"),
    ("P1", 100, 10, 30, "IPR2", "Zinc finger", "GO:1|GO:2"),
    ("P1", 100, 5, 50, "-", "-", None),
    ("P2", 200, 10, 190, "IPR2", "Zinc finger", "GO:2"),
    ("P2", 200, 20, 60, "IPR2", "Zinc finger", "-"),
    ("P3", 300, 1, 291, "IPR3", "Helicase", "GO:3"),
]


@pytest.fixture(scope="module")
def small(spark):
    rows = [(p, "md5", n, "Pfam", "PF", "sig", s, e, "-", "T", "01-01-2024", a, d, g, "-") for p, n, s, e, a, d, g in SMALL]
    return spark.createDataFrame(rows, ANNOTATION_SCHEMA)


def _ranked(df, col):
    return [(r[col], r.n) for r in df.orderBy("rank").collect()]


def test_questions_on_small_table(small):
    assert ops.distinct_accessions(small).first()[0] == 4
    assert ops.distinct_accessions(small, annotated_only=True).first()[0] == 3
    assert ops.annotations_per_protein(small).first()[0] == 2.0
    assert round(ops.annotations_per_protein(small, annotated_only=True).first()[0], 6) == 1.666667
    assert tuple(ops.most_common_go_term(small).first()) == ("GO:1|GO:2", 2)
    assert tuple(ops.most_common_go_term(small, split_terms=True).first()) == ("GO:2", 3)
    assert ops.first_feature_size(small).first()[0] == 95
    assert ops.mean_feature_size(small).first()[0] == 125.0
    assert _ranked(ops.top_accessions(small), "interpro_accession") == [("IPR2", 3), ("IPR1", 1), ("IPR3", 1)]
    assert _ranked(ops.top_covering_accessions(small), "interpro_accession") == [("IPR1", 1), ("IPR3", 1)]
    assert _ranked(ops.top_covering_accessions(small, formula="literal"), "interpro_accession") == [
        ("IPR2", 3), ("IPR1", 1), ("IPR3", 1)]
    assert _ranked(ops.top_descriptions(small), "interpro_description")[0] == ("Zinc finger", 3)
    assert _ranked(ops.rarest_descriptions(small), "interpro_description") == [
        ("Helicase", 1), ("Kinase", 1), ("Zinc finger", 3)]
    assert _ranked(ops.top_covering_descriptions(small), "interpro_description") == [("Helicase", 1), ("Kinase", 1)]
    assert round(ops.length_count_r2(small).first()[0], 6) == 0.035714
    assert round(ops.length_count_r2(small, by="protein").first()[0], 6) == 0.75


def test_constant_counts_give_null_r2(spark):
    rows = [("P1", "m", 100, "a", "s", "d", 1, 5, "-", "T", "d", "IPR1", "x", "-", "-"),
            ("P2", "m", 200, "a", "s", "d", 1, 5, "-", "T", "d", "IPR2", "x", "-", "-")]
    assert ops.length_count_r2(spark.createDataFrame(rows, ANNOTATION_SCHEMA)).first()[0] is None


def test_tsv_reader_keeps_quotes_and_fills_short_lines(spark, tmp_path):
    lines = [
        'P1\tm\t100\tPfam\tPF1\t"half quoted, with comma\t1\t96\t-\tT\t01-01-2024\tIPR1\tKinase \tGO:1\t-',
        "P2\tm\tx\tPfam\tPF1\tdesc\t1\t9\t-\tT\t01-01-2024\t-\t-",
        "P3\tm\t0\tPfam\tPF1\tαβ domain\t5\t2\t-\tT\t01-01-2024\t\tγ\t-\t-",
    ]
    path = tmp_path / "a.tsv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = read_annotations(spark, str(path)).collect()
    assert rows[0].signature_description == '"half quoted, with comma'
    assert rows[0].interpro_description == "Kinase "
    assert rows[1].sequence_length is None and rows[1].go_terms is None and rows[1].pathways is None
    assert rows[2].interpro_accession is None and rows[2].signature_description == "αβ domain"


def test_report_writes_quoted_csv(spark, small, tmp_path):
    out = str(tmp_path / "report")
    report = plans.annotation_report(spark, small, out, str(tmp_path / "staging")).orderBy("question").collect()
    assert [r.question for r in report] == list(range(1, 11))
    assert report[0].answer == "4"
    assert '"value":"IPR2","n":3' in report[4].answer
    assert all("Scan" in r.plan or "scan" in r.plan.lower() for r in report)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    parsed = list(csv.reader(io.StringIO(text)))
    assert [int(r[0]) for r in parsed] == list(range(1, 11))


@pytest.mark.parametrize(
    "job, sql",
    [
        (plans.filter_annotated, plans.FILTER_ANNOTATED_SQL),
        (plans.with_feature_size, plans.WITH_FEATURE_SIZE_SQL),
        (plans.filter_coverage, plans.FILTER_COVERAGE_SQL),
        (plans.distinct_accessions, plans.DISTINCT_ACCESSIONS_SQL),
        (plans.distinct_accessions_annotated, plans.DISTINCT_ANNOTATED_ACCESSIONS_SQL),
        (plans.annotations_per_protein, plans.ANNOTATIONS_PER_PROTEIN_SQL),
        (plans.annotations_per_protein_annotated, plans.ANNOTATED_PER_PROTEIN_SQL),
        (plans.most_common_go_term, plans.MOST_COMMON_GO_FIELD_SQL),
        (plans.most_common_go_term_split, plans.MOST_COMMON_GO_TERM_SQL),
        (plans.feature_size, plans.FIRST_FEATURE_SIZE_SQL),
        (plans.feature_size_mean, plans.MEAN_FEATURE_SIZE_SQL),
        (plans.top_accessions, plans.TOP_ACCESSIONS_SQL),
        (plans.top_covering_accessions, plans.TOP_COVERING_ACCESSIONS_SQL),
        (plans.top_covering_accessions_literal, plans.TOP_COVERING_ACCESSIONS_LITERAL_SQL),
        (plans.top_descriptions, plans.TOP_DESCRIPTIONS_SQL),
        (plans.rarest_descriptions, plans.RAREST_DESCRIPTIONS_SQL),
        (plans.top_covering_descriptions, plans.TOP_COVERING_DESCRIPTIONS_SQL),
        (plans.length_count_r2, plans.LENGTH_COUNT_R2_SQL),
        (plans.length_count_r2_by_protein, plans.LENGTH_COUNT_R2_BY_PROTEIN_SQL),
        (plans.top_k_by_count, plans.TOP_SIGNATURES_SQL),
        (plans.top_pathways, plans.TOP_PATHWAYS_SQL),
    ],
)
def test_jobs_match_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_approximate_count_within_five_percent(spark, sf001):
    exact = plans.distinct_accessions_annotated(spark, sf001).first()[0]
    estimate = plans.approximate_distinct_accessions(spark, sf001).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact
