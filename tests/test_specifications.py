"""Tests that every job with a SQL specification returns the same result as that SQL."""

import pytest

from factorsieve.jobs import JOBS_BY_NAME
from factorsieve.session import map_concurrently
from factorsieve.specs import load_specification
from tests.support import make_large_scale_session, assert_same_table, run_sql

JOBS_WITH_SPECS = [
    name for name, job in JOBS_BY_NAME.items() if load_specification(job)
]


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_its_specification(spark, markets, odd_market, name):
    job = JOBS_BY_NAME[name]
    runs = [
        *[(spark.newSession(), data_dir) for data_dir in markets],
        (make_large_scale_session(spark), odd_market),
    ]
    for (_, data_dir), result in zip(
        runs, map_concurrently(spark, lambda job_args: job(*job_args).toArrow(), runs)
    ):
        assert_same_table(result, run_sql(data_dir, load_specification(job)), data_dir)


def test_edge_case_data_produces_rows_for_every_specification(odd_market):
    assert [
        name
        for name in JOBS_WITH_SPECS
        if run_sql(odd_market, load_specification(JOBS_BY_NAME[name])).num_rows == 0
    ] == []


@pytest.mark.parametrize(
    ("name", "column", "cases"),
    [
        ("earnings_surprise", "outcome", 5),
        ("latest_surprise", "outcome", 4),
        ("deep_value_quadrants", "quadrant", 4),
    ],
)
def test_edge_case_data_covers_every_output_category(odd_market, name, column, cases):
    assert (
        len(
            run_sql(odd_market, load_specification(JOBS_BY_NAME[name]))[column].unique()
        )
        == cases
    )
