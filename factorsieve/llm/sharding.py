"""Sorted, size-balanced sharding by histogram sort (Kale and Krishnan, 1993), using only DataFrame operations.

Each pass counts the exact bytes between candidate boundaries (probes), and the next pass adds probes
where a split point is still too far from its target. These passes use only keys and sizes. The full
rows are shuffled once, at the end.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    greatest,
    length,
    lit,
    row_number,
    when,
    xxhash64,
)

from factorsieve.folders import materialise, staging_scope
from factorsieve.llm.frames import long_array_literal, pack, unpack, utf8_bytes
from factorsieve.session import get_shuffle_partitions

_MIN_KEY = -(1 << 63)
_PROBES_PER_RANGE = 32
_RANGES_PER_TASK = 4


class KeyRange(NamedTuple):
    """A histogram bin between two probes: its minimum and maximum key, row count and total size."""

    low: int
    high: int
    rows: int
    size: int


def stored_size(text_col: str = "text") -> Column:
    """Return the text's length in UTF-8 bytes (0 if null), plus one byte for a terminator."""
    return length(utf8_bytes(text_col)).cast("long") + 1


def random_sort_key(
    seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> Column:
    """Return a deterministic pseudo-random sort key, which includes the id to spread out duplicate texts."""
    return xxhash64(lit(seed), id_col, text_col)


def assign_shards(
    df: DataFrame, num_shards: int, key: Column, size: Column, tolerance: float = 0.001
) -> DataFrame:
    """Sort rows by an integer ``key`` and split them into ``num_shards`` shards of roughly equal total ``size``.

    Adds ``size``, ``shard`` (zero-based) and ``slot``, the row's position in its shard (consecutive from 0).
    Each split point is within ``tolerance`` times the shard size of its target, or else at the nearest key
    boundary. Slots are numbered within small key ranges, so no task holds a whole shard.

    Rows with equal keys, such as duplicates, get adjacent slots in the same shard. Null keys sort first, and
    a null or negative size counts as 0. Shards may be empty if there are few rows or one very large row.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = pack(
        df,
        key=coalesce(key.cast("long"), lit(_MIN_KEY)),
        size=greatest(size.cast("long"), lit(0)),
    )
    with staging_scope():
        ranges = _refine_key_ranges(
            materialise(packed.select("key", "size")), num_shards, tolerance
        ) or [KeyRange(0, 0, 0, 0)]

    shard_starts = [
        0,
        *(split for split, _ in _choose_split_points(ranges, num_shards)),
    ]
    row_offsets = [0, *accumulate(key_range.rows for key_range in ranges)]
    shard_by_range = [
        bisect_right(shard_starts, index) - 1 for index in range(len(ranges))
    ]
    slot_offsets = [
        row_offsets[index] - row_offsets[shard_starts[shard]]
        for index, shard in enumerate(shard_by_range)
    ]
    position_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    )
    return unpack(
        packed.withColumn("range", _range_index(key_range.low for key_range in ranges)),
        size=col("size"),
        shard=get(long_array_literal(shard_by_range), "range").cast("int"),
        slot=get(long_array_literal(slot_offsets), "range") + position_in_range,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory per shard. Reading files in name order gives slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _refine_key_ranges(
    keys: DataFrame, num_shards: int, tolerance: float
) -> list[KeyRange]:
    """Subdivide key ranges until all split points are within tolerance and each range is a small part of a task."""
    ranges = _compute_key_histogram(keys, [0])
    total_rows = sum(key_range.rows for key_range in ranges)
    total_size = sum(key_range.size for key_range in ranges)
    min_ranges = _RANGES_PER_TASK * get_shuffle_partitions(keys.sparkSession)
    while ranges:
        splits = _choose_split_points(ranges, num_shards)
        out_of_tolerance = {
            split - (error > 0)
            for split, error in splits
            if abs(error) > tolerance * total_size / num_shards
        }
        probes = {key_range.low for key_range in ranges}
        for index, key_range in enumerate(ranges):
            load = min_ranges * max(
                key_range.rows / total_rows, key_range.size / max(total_size, 1)
            )
            if load > 1 or index in out_of_tolerance:
                num_parts = max(_PROBES_PER_RANGE, math.ceil(2 * load))
                probes.update(
                    key_range.high
                    - (key_range.high - key_range.low) * part // num_parts
                    for part in range(1, num_parts)
                )
        if len(probes) == len(ranges):
            break
        ranges = _compute_key_histogram(keys, probes)
    return ranges


def _compute_key_histogram(keys: DataFrame, probes: Iterable[int]) -> list[KeyRange]:
    grouped = keys.groupBy(_range_index(probes).alias("range"))
    histogram = grouped.agg(F.min("key"), F.max("key"), count("*"), F.sum("size"))
    return sorted(KeyRange(*row[1:]) for row in histogram.collect())


def _choose_split_points(
    ranges: list[KeyRange], num_shards: int
) -> list[tuple[int, float]]:
    """Return each split point as the index of the range it precedes and its signed deviation from the target."""
    size_offsets = [0, *accumulate(key_range.size for key_range in ranges)]
    splits = []
    for target in (
        size_offsets[-1] * shard / num_shards for shard in range(1, num_shards)
    ):
        upper = min(bisect_right(size_offsets, target), len(ranges))
        split = (
            upper
            if size_offsets[upper] - target < target - size_offsets[upper - 1]
            else upper - 1
        )
        splits.append((split, size_offsets[split] - target))
    return splits


def _range_index(probes: Iterable[int]) -> Column:
    """Binary search for the index of the last probe at or below ``key``, or 0 if there is none."""
    sorted_probes = sorted(probes)
    steps = long_array_literal(
        1 << bit for bit in reversed(range(len(sorted_probes).bit_length()))
    ).cast("array<int>")

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(long_array_literal(sorted_probes), index + step) <= col("key"),
            index + step,
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
