"""Tests for the corpus queries: results against their SQL specifications, and physical plans."""

import duckdb
import pytest

from factorsieve.llm import queries
from factorsieve.specs import load_specification
from tests.support import assert_same_table


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.nearest_embeddings,
        queries.benchmark_contamination,
        queries.repeated_word_removal,
    ],
)
def test_query_matches_sql_specification(spark, samples, query):
    folder = str(samples / "sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "embeddings"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        assert_same_table(
            query(spark, folder).toArrow(),
            connection.sql(load_specification(query)).to_arrow_table(),
        )


@pytest.mark.parametrize("query", [queries.balanced_shards, queries.source_mix])
def test_sharding_and_mixing_shuffle_once_without_python_udfs(spark, samples, query):
    plan = get_physical_plan(query(spark, str(samples / "sf0.001")))
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.benchmark_contamination, queries.toxicity_scores],
)
def test_filters_run_in_one_pass_without_shuffle(spark, samples, query):
    plan = get_physical_plan(query(spark, str(samples / "sf0.001")))
    assert "Exchange" not in plan and "Join" not in plan
    assert plan.count("ArrowEvalPython") == 1
