"""Compare generic operators with brute-force implementations on skewed input."""

from collections import Counter
from datetime import date
from itertools import combinations, product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, median, spark_partition_id

from factorsieve.operators.asof import join_as_of
from factorsieve.operators.components import connected_components
from factorsieve.operators.day_sets import build_day_sets, exclude_known_days
from factorsieve.operators.keyed import (
    get_first_per_key,
    get_last_per_key,
    filter_by_keys,
)
from factorsieve.operators.ordering import (
    average_rank,
    desc,
    compute_medians,
    ntile,
    rank,
    running_total,
    with_rankings,
)
from factorsieve.operators.reshape import pivot_wide
from factorsieve.operators.tiles import map_tiles_between, map_tiles_within
from factorsieve.operators.trimming import compute_trimmed_moments
from factorsieve.session import create_local_df
from tests.support import make_large_scale_session, collect_by_key, rows


@pytest.fixture(params=["whole", "sliced"])
def skewed(request, spark):
    """Return a DataFrame with half its rows in one group and a third sharing one value. Groups and values can be null."""
    rng = Random(5)
    teams = rng.choices(["hot", "hot", "warm", None], k=3000)
    values = rng.choices([7.0] * 50 + [None] * 20 + list(range(-40, 40)), k=3000)
    records = list(zip(range(3000), teams, values))
    records += [(3000, "alone", 1.0), (3001, "pair", 1.0), (3002, "pair", 2.0)]
    session = make_large_scale_session(spark) if request.param == "sliced" else spark
    return create_local_df(session, records, "id bigint, team string, value double")


def test_rankings_match_builtin_window_functions(skewed):
    ranked_df = with_rankings(
        skewed,
        overall=rank(desc("value")),
        in_team=rank("value", within=["team"]),
        middle=average_rank("value", within=["team"]),
        bucket=ntile(7, desc("value"), "id", within=["team"]),
        total=running_total("id", "value"),
    )
    over_clause = "OVER (PARTITION BY team ORDER BY value NULLS LAST)"
    expected_df = skewed.selectExpr(
        "*",
        "rank() OVER (ORDER BY value DESC NULLS FIRST)",
        f"rank() {over_clause}",
        f"(rank() {over_clause} + count(*) {over_clause}) / 2",
        "ntile(7) OVER (PARTITION BY team ORDER BY value DESC NULLS FIRST, id)",
        "sum(id) OVER (ORDER BY value NULLS LAST)",
    )
    assert sorted(ranked_df.collect()) == sorted(expected_df.collect())


def test_medians_are_exact(skewed):
    expected = collect_by_key(
        skewed.groupBy("team").agg(median("value").alias("median")), "team", "median"
    )
    assert (
        collect_by_key(compute_medians(skewed, "value", ["team"]), "team", "median")
        == expected
    )


@pytest.mark.parametrize(
    "ranking", [rank("value"), ntile(5, "value", "id")], ids=["ties", "tie-break"]
)
def test_hot_key_is_distributed_across_partitions(spark, ranking):
    skewed_df = (
        make_large_scale_session(spark)
        .range(20_000)
        .selectExpr("id", "if(id % 5 = 0, id, 0) AS value")
    )
    ranked_pdf = (
        with_rankings(skewed_df, place=ranking)
        .select("place", spark_partition_id().alias("task"))
        .toPandas()
    )
    assert ranked_pdf.task.value_counts(normalize=True).max() < 0.3


def test_deduplication_by_key_preserves_nulls(spark):
    records = [("k", None, 1), ("k", None, 1), ("k", 5, 2), ("k", None, 3)]
    df = create_local_df(spark, records, "k string, v int, seq int")
    assert rows(get_first_per_key(df, ["k"], "seq")) == [("k", None, 1)]
    assert rows(get_last_per_key(df, ["k"], "seq")) == [("k", None, 3)]


@pytest.mark.parametrize("wanted", [0, 3, 1500])
def test_filter_by_keys_handles_small_and_large_key_sets(spark, wanted):
    filtered_df = filter_by_keys(
        spark.range(2000), spark.range(wanted).union(spark.range(wanted)), "id"
    )
    assert sorted(rows(filtered_df)) == [(key,) for key in range(wanted)]


@pytest.mark.parametrize("large", [False, True])
def test_known_days_are_excluded_per_key(spark, large):
    session = make_large_scale_session(spark) if large else spark
    days_df = session.range(300).selectExpr(
        "id", "id % 3 AS k", "date_add(DATE '2024-01-01', int(id / 3)) AS date"
    )
    is_known = expr("k = 0 AND id < 200 OR k = 1 AND id % 2 = 1")
    remaining_df = exclude_known_days(
        days_df, build_day_sets(days_df.where(is_known), "k"), "k"
    )
    assert sorted(rows(remaining_df)) == sorted(rows(days_df.where(~is_known)))


def test_as_of_join_includes_exact_matches_and_does_not_forward_fill_nulls(spark):
    days_df = create_local_df(
        spark, [(1, 4), (1, 5), (1, 6), (1, 9), (2, 9)], "k int, t int"
    )
    facts_df = create_local_df(
        spark,
        [(1, 5, "first"), (1, 8, None), (3, 1, "other")],
        "k int, since int, fact string",
    )
    joined_df = join_as_of(
        days_df, facts_df, key="k", at=col("t"), known_from=col("since")
    ).orderBy("k", "t")
    assert rows(joined_df, "since", "fact") == [
        (None, None),
        (5, "first"),
        (5, "first"),
        (8, None),
        (None, None),
    ]


def test_connected_components_handles_long_chains_and_disjoint_subgraphs(spark):
    chain = Random(2).sample(range(100, 300), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(99, leaf) for leaf in range(50)],
        (70, 71),
        (71, 70),
        (80, 80),
    ]
    roots = collect_by_key(
        connected_components(create_local_df(spark, edges, "a bigint, b bigint")),
        "node",
        "root",
    )
    assert roots == {
        **dict.fromkeys(range(101, 300), 100),
        **dict.fromkeys([*range(1, 50), 99], 0),
        71: 70,
    }


def make_pair_listing_kernel():
    """Return a kernel and its output schema. The kernel emits every ID pair in a tile with the tile size."""

    def kernel(left, right):
        ids = left["id"].to_pylist(), right["id"].to_pylist()
        pairs = np.array(
            list(combinations(ids[0], 2) if left is right else product(*ids)), dtype=int
        ).reshape(-1, 2)
        return {
            "a": pairs[:, 0],
            "b": pairs[:, 1],
            "size": np.full(len(pairs), max(map(len, ids))),
        }

    return kernel, "a bigint, b bigint, size bigint"


def test_map_tiles_within_emits_each_pair_once_with_bounded_tile_size(spark):
    members_df = spark.range(70).selectExpr(
        "id", "if(id < 60, 0, id % 4) + int(id >= 60) AS team"
    )
    pair_rows = rows(
        map_tiles_within(
            members_df, ["team"], "id", *make_pair_listing_kernel(), block_rows=8
        )
    )
    team_by_id = collect_by_key(members_df, "id", "team")
    assert Counter(tuple(sorted(pair)) for *pair, _ in pair_rows) == Counter(
        (a, b) for a, b in combinations(range(70), 2) if team_by_id[a] == team_by_id[b]
    )
    assert max(size for *_, size in pair_rows) <= 16


def test_map_tiles_between_matches_cross_join(spark):
    pairs = rows(
        map_tiles_between(
            spark.range(7), spark.range(30), *make_pair_listing_kernel(), block_rows=2
        ),
        "a",
        "b",
    )
    assert sorted(pairs) == list(product(range(7), range(30)))


def test_trimmed_moments_match_iterative_sigma_clipping(spark):
    samples = {
        date(2024, 1, 1): np.random.default_rng(1).standard_cauchy(2000),
        date(2024, 4, 1): np.array([0.1] * 30 + [50.0]),
        date(2024, 7, 1): np.array([4.0]),
    }
    df = create_local_df(
        spark,
        [(key, x) for key, xs in samples.items() for x in xs],
        "season date, x double",
    )
    for season, *actual in compute_trimmed_moments(df, "season", "x").collect():
        inliers = pd.Series(samples[season])
        iterations = 0
        while (
            inliers.nunique() > 1
            and (
                is_outlier := (inliers - inliers.mean()).abs() > 3 * inliers.std()
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        stddev = inliers.std() if len(inliers) > 1 else None
        assert actual == pytest.approx(
            [len(samples[season]), len(inliers), iterations, inliers.mean(), stddev]
        )


def test_pivot_raises_when_pivot_max_values_is_exceeded(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", 2)
    with pytest.raises(ValueError, match="over 2 values"):
        pivot_wide(
            session.range(3).selectExpr("0 AS row", "string(id) AS label", "id"),
            "row",
            "label",
            "id",
        )
