"""Tests that salted joins match unsalted joins and distribute rows evenly across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from factorsieve.operators.components import connected_components
from factorsieve.operators.skew import join_salted
from tests.support import make_large_scale_session, assert_same_table, collect_by_key


@pytest.fixture
def session(spark):
    """Return a large-scale session with AQE disabled, so only salting can split a key across partitions."""
    large_scale_session = make_large_scale_session(spark)
    large_scale_session.conf.set("spark.sql.adaptive.enabled", False)
    return large_scale_session


def make_skewed_df(session):
    """Build a DataFrame where a third of the rows have key 0, a third a null key, and the rest unique keys."""
    return session.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def make_lookup_df(session):
    """Build a lookup DataFrame with two rows for each key below 4500 and one row with a null key."""
    return session.range(9001).selectExpr(
        "nullif(id div 2, 4500) AS key", "id AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(session, how):
    for left_df in (make_skewed_df(session), make_skewed_df(session).filter("id < 0")):
        salted_df = join_salted(
            left_df, make_lookup_df(session), "key", how, spread="id"
        )
        assert_same_table(
            salted_df.toArrow(),
            left_df.join(make_lookup_df(session), "key", how).toArrow(),
        )


def test_salted_join_splits_hot_key_across_partitions(session):
    def get_max_partition_rows(joined_df):
        return (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    unique_lookup_df = make_lookup_df(session).filter("value % 2 = 0")
    assert (
        get_max_partition_rows(
            make_skewed_df(session).join(unique_lookup_df, "key", "left")
        )
        > 3000
    )
    assert (
        get_max_partition_rows(
            join_salted(
                make_skewed_df(session), unique_lookup_df, "key", "left", spread="id"
            )
        )
        < 1800
    )


def test_small_lookup_is_broadcast_without_shuffle(spark):
    plan = (
        join_salted(make_skewed_df(spark), make_lookup_df(spark), "key", spread="id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_salted_join_rejects_full_outer_join(session):
    with pytest.raises(ValueError):
        join_salted(
            make_skewed_df(session), make_lookup_df(session), "key", "full", spread="id"
        )


def test_connected_components_with_low_middle_and_high_hub_ids(session):
    edges = session.range(300).selectExpr(
        "id", "CASE id div 100 WHEN 0 THEN 0 WHEN 1 THEN 150 ELSE 299 END"
    )
    assert collect_by_key(connected_components(edges), "node", "root") == {
        n: n // 100 * 100 for n in range(300) if n % 100
    }
