"""Paired timing comparison: join, mean differences, t-test and its p-value."""

from __future__ import annotations

import math

import pytest

from strandline.functions.stats import student_t_two_sided_p
from strandline.operators import measurements as ops
from strandline.plans import measurements as plans
from strandline.sources.measurements import read_measurements
from tests.conftest import assert_matches_sql


@pytest.fixture(scope="module")
def tables(spark):
    pool = spark.createDataFrame([(1, 1, 100.0), (1, 2, 50.0), (1, 3, 34.0), (1, 4, 26.0)], "experiment_id bigint, cores int, seconds double")
    mpi = spark.createDataFrame([(1, 1, None), (1, 2, 54.0), (1, 3, 36.0), (1, 4, 29.0)], "experiment_id bigint, ranks int, seconds double")
    return pool, mpi


def test_mean_difference_keeps_unpaired_side(tables):
    assert round(ops.mean_difference(*tables).first().mean_difference, 6) == 12.833333


def test_paired_t_test_values(tables):
    r = ops.paired_t_test(*tables).first()
    assert r.n_pairs == 3 and r.paired_mean_difference == -3.0
    assert round(r.t, 6) == -5.196152
    assert round(r.p, 6) == 0.035099


def test_t_test_undefined_cases(spark):
    pool = spark.createDataFrame([(1, 2, 5.0), (2, 2, 5.0), (2, 3, 6.0), (3, 2, None)], "experiment_id bigint, cores int, seconds double")
    mpi = spark.createDataFrame([(1, 2, 4.0), (2, 2, 4.0), (2, 3, 5.0), (3, 2, 1.0)], "experiment_id bigint, ranks int, seconds double")
    got = {r.experiment_id: r for r in ops.paired_t_test(pool, mpi).collect()}
    assert got[1].n_pairs == 1 and got[1].t is None and got[1].p is None
    assert got[2].n_pairs == 2 and got[2].t is None
    assert got[3].n_pairs == 0 and got[3].paired_mean_difference is None


def test_one_sided_experiment_gives_nulls(spark):
    pool = spark.createDataFrame([(9, 1, 3.0), (9, 1, 4.0)], "experiment_id bigint, cores int, seconds double")
    mpi = spark.createDataFrame([(9, 1, None)], "experiment_id bigint, ranks int, seconds double")
    r = ops.timing_comparison(pool, mpi).first()
    assert r.mean_difference is None and r.n_pairs == 0
    assert r.paired_mean_difference is None and r.t is None and r.p is None


def test_p_values():
    """Closed forms for 1 and 2 degrees of freedom, published quantiles, and the normal limit."""
    for t in (0.0, 0.3, 2.0, 40.0, 1e6):
        assert math.isclose(student_t_two_sided_p(t, 1), 1 - 2 / math.pi * math.atan(t) if t < 50 else 2 / math.pi * math.atan(1 / t), rel_tol=1e-9)
        assert math.isclose(student_t_two_sided_p(-t, 2), 2 / (2 + t * t + t * math.sqrt(2 + t * t)), rel_tol=1e-9)
    for dof, quantile in ((5, 2.570582), (10, 2.228139), (30, 2.042272), (100, 1.983972)):
        assert abs(student_t_two_sided_p(quantile, dof) - 0.05) < 1e-6
    assert abs(student_t_two_sided_p(1.959966, 1e6) - 0.05) < 1e-6


def test_equal_differences_have_no_t(spark):
    """Made-up times: three repeats of 0.1, whose sum is not exactly 0.3."""
    pool = spark.createDataFrame([(1, 2, 0.1)] * 3 + [(1, 3, 0.1)], "experiment_id long, cores int, seconds double")
    mpi = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.5)], "experiment_id long, ranks int, seconds double")
    row = ops.paired_t_test(pool, mpi).first()
    assert row.n_pairs == 4 and row.t is None and row.p is None


def test_csv_reader_treats_null_text_as_missing(spark, tmp_path):
    path = tmp_path / "mpi.csv"
    path.write_text("experiment_id,ranks,seconds\n7,1,NULL\n7,2,3.5\n")
    rows = read_measurements(spark, str(path), "ranks").collect()
    assert rows[0].seconds is None and rows[1].seconds == 3.5


@pytest.mark.parametrize(
    "job, sql",
    [(plans.pair_measurements, plans.PAIR_MEASUREMENTS_SQL), (plans.mean_difference, plans.MEAN_DIFFERENCE_SQL)],
)
def test_jobs_match_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def _brute_force(pool_rows, mpi_rows):
    """Statistics over explicitly listed pairs, with plain Python."""
    out = {}
    for e in sorted({r[0] for r in pool_rows}):
        pairs = [(p[2], m[2]) for p in pool_rows for m in mpi_rows if p[0] == e and m[0] == e and p[1] == m[1]]
        if not pairs:
            continue
        xs = [x for x, _ in pairs if x is not None]
        ys = [y for _, y in pairs if y is not None]
        d = [x - y for x, y in pairs if x is not None and y is not None]
        md = (sum(xs) / len(xs) - sum(ys) / len(ys)) if xs and ys else None
        mean = sum(d) / len(d) if d else None
        t = None
        if len(d) >= 2:
            var = sum((v - mean) ** 2 for v in d) / (len(d) - 1)
            t = mean / (var ** 0.5 / len(d) ** 0.5) if var > 0 else None
        out[e] = (md, len(d), mean, t)
    return out


def test_moments_equal_explicit_pairs_with_repeated_keys(spark):
    # Made-up timings: key (1, 2) repeats on both sides, NULLs on either side, a key on one side only.
    pool_rows = [(1, 2, 10.0), (1, 2, 12.0), (1, 2, None), (1, 3, 7.0), (1, 4, 9.0), (2, 2, 5.0), (2, 2, 5.0)]
    mpi_rows = [(1, 2, 11.0), (1, 2, 8.5), (1, 3, None), (1, 3, 6.0), (1, 5, 1.0), (2, 2, 4.0)]
    pool = spark.createDataFrame(pool_rows, "experiment_id bigint, cores int, seconds double")
    mpi = spark.createDataFrame(mpi_rows, "experiment_id bigint, ranks int, seconds double")
    got = {r.experiment_id: r for r in ops.timing_comparison(pool, mpi).collect()}
    want = _brute_force(pool_rows, mpi_rows)
    assert set(got) == set(want)
    for e, (md, n, mean, t) in want.items():
        r = got[e]
        assert abs(r.mean_difference - md) < 1e-9 and r.n_pairs == n and abs(r.paired_mean_difference - mean) < 1e-9
        assert (r.t is None and t is None) or abs(r.t - t) < 1e-9


def test_comparison_matches_explicit_pairs_on_odd_rows(spark, odd):
    pool = spark.read.parquet(f"{odd}/pool_timings.parquet")
    mpi = spark.read.parquet(f"{odd}/mpi_timings.parquet")
    want = _brute_force([tuple(r) for r in pool.collect()], [tuple(r) for r in mpi.collect()])
    got = {r.experiment_id: r for r in ops.timing_comparison(pool, mpi).collect()}
    assert set(got) == set(want)
    for e, (md, n, mean, t) in want.items():
        r = got[e]
        assert (md is None and r.mean_difference is None) or abs(r.mean_difference - md) < 1e-6
        assert r.n_pairs == n
        assert (t is None and r.t is None) or abs(r.t - t) < 1e-6 * max(1.0, abs(t))
