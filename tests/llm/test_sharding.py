"""Tests for histogram-sort sharding against cumulative sizes from a full sort."""

from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from factorsieve.llm.sharding import (
    assign_shards,
    random_sort_key,
    stored_size,
    write_shards,
)
from factorsieve.session import create_local_df
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    with_colliding_columns,
)
from tests.support import make_large_scale_session, rows


def assert_contiguous_slots(assignments: list[tuple]) -> None:
    for shard in {row[0] for row in assignments}:
        slots = sorted(row[1] for row in assignments if row[0] == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize(
    "key",
    ["xxhash64(id)", "if(id % 3 = 0, id, id * id * id * id - 9000000000000000000)"],
)
@pytest.mark.parametrize("tolerance", [0.0, 0.02])
def test_shards_are_sorted_ranges_with_boundaries_within_tolerance(
    spark, key, tolerance
):
    df = (
        make_large_scale_session(spark)
        .range(5000)
        .selectExpr(f"{key} AS key", "1 + id * id % 97 AS bytes")
    )
    sharded_df = assign_shards(df, 7, col("key"), col("bytes"), tolerance)
    assignments = sorted(rows(sharded_df, "shard", "slot", "key", "size"))
    assert_contiguous_slots(assignments)
    assert [row[2] for row in assignments] == sorted(row.key for row in df.collect())
    offsets = [0, *accumulate(row[3] for row in assignments)]
    for shard in range(1, 7):
        target, boundary = offsets[-1] * shard / 7, sum(
            row[3] for row in assignments if row[0] < shard
        )
        assert abs(boundary - target) <= max(
            tolerance * offsets[-1] / 7, min(abs(offset - target) for offset in offsets)
        )


def test_shards_are_balanced_with_duplicate_texts_and_independent_of_partitioning(
    spark,
):
    documents = [
        (i, "the same text" if i % 3 == 0 else f"text {i}") for i in range(3000)
    ]
    single_partition_rows, multi_partition_rows = (
        sorted(
            rows(
                assign_shards(
                    make_documents_df(spark, documents, num_partitions),
                    4,
                    random_sort_key(),
                    stored_size(),
                )
            )
        )
        for num_partitions in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
    shard_sizes = [
        sum(row[2] for row in single_partition_rows if row[3] == shard)
        for shard in range(4)
    ]
    assert max(shard_sizes) - min(shard_sizes) < 0.005 * max(shard_sizes)


def test_assigns_slots_to_all_edge_case_rows(spark):
    documents = [
        (1, "é"),
        (1, "é"),
        (2, None),
        (3, ""),
        (None, None),
        (None, None),
        (4, "x" * 3_000_000),
    ]
    sharded_df = assign_shards(
        with_colliding_columns(make_documents_df(spark, documents)),
        16,
        random_sort_key(),
        stored_size(),
    )
    assignments = rows(sharded_df, "shard", "slot", "size")
    assert_contiguous_slots(assignments)
    assert sorted(row[2] for row in assignments) == [1, 1, 1, 1, 3, 3, 3_000_001]
    assert {row[0] for row in assignments} <= set(range(16))
    assert_columns_preserved(sharded_df, "size", "shard", "slot")


def test_null_keys_sort_first_and_null_or_negative_sizes_count_as_zero(spark):
    df = create_local_df(
        spark, [(None, 5), (1, None), (2, 5), (3, -9), (4, 10)], "key long, bytes long"
    )
    assignments = rows(
        assign_shards(df, 2, col("key"), col("bytes")), "shard", "slot", "key", "size"
    )
    assert sorted(assignments) == [
        (0, 0, None, 5),
        (0, 1, 1, 0),
        (0, 2, 2, 5),
        (0, 3, 3, 0),
        (1, 0, 4, 10),
    ]
    assert assign_shards(df.limit(0), 2, col("key"), col("bytes")).collect() == []


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_large_scale_session(spark).range(600), 3, col("id"), lit(1)),
        f"{tmp_path}/shards",
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        ids = [
            row_id for file in files for row_id in pq.read_table(file)["id"].to_pylist()
        ]
        assert ids == list(range(200 * shard, 200 * shard + 200))
