"""Exact ranks, buckets, running totals and medians that never sort a large group in one task.

A plain window sends a whole universe, month or sector to a single task. This module instead
range-partitions the rows into slices at sampled boundary keys. Rows are sorted within their slice,
and a small table of row counts gives each slice's offset. The sample affects only load balancing,
never the result.

A hot key is almost certain to be sampled, and the rows equal to a boundary key get their own
slice. They are all tied, so they need no sorting and are salted across many tasks.

Slicing costs a few extra jobs. Input whose materialised size is within the byte threshold set by
``SLICE_THRESHOLD_CONF`` fits in one task and uses plain windows.

Null sorts as the largest value: last when ascending and first when descending.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc_nulls_first,
    floor,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    negative,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from factorsieve.folders import materialise, materialise_with_size
from factorsieve.functions.arrays import search_sorted
from factorsieve.operators.reshape import union_all
from factorsieve.session import get_shuffle_partitions

# Session config key and default for the materialised size above which the input is sliced.
SLICE_THRESHOLD_CONF = "spark.factorsieve.sliceAboveBytes"
_DEFAULT_SLICE_THRESHOLD_BYTES = 2 * 1024 * 1024

_BOUNDARIES_PER_PARTITION = 4
_MAX_BOUNDARIES = 4096
_SAMPLES_PER_BOUNDARY = 8


class SortKey(NamedTuple):
    """A sort column and direction. A plain column name is treated as an ascending key."""

    column: str
    descending: bool = False


def desc(column: str) -> SortKey:
    """Return a descending sort key for a numeric column."""
    return SortKey(column, descending=True)


class RankPosition(NamedTuple):
    """A row's position in its group: the number of rows strictly before it, before or tied, and in total."""

    before: Column
    through: Column
    size: Column


@dataclass(frozen=True)
class Ranking:
    """A value derived from each row's sort position. If ``weight`` is set, rows are weighted by that column."""

    order: tuple[SortKey, ...]
    within: tuple[str, ...]
    value: Callable[[RankPosition], Column]
    weight: str | None = None


def custom_ranking(
    value_fn: Callable[[RankPosition], Column],
    *order: SortKey | str,
    within: Sequence[str] = (),
    weight: str | None = None,
) -> Ranking:
    """Define a ranking as an arbitrary function of a row's position within its group."""
    sort_keys = tuple(SortKey(key) if isinstance(key, str) else key for key in order)
    return Ranking(sort_keys, tuple(within), value_fn, weight)


def rank(*order: SortKey | str, within: Sequence[str] = ()) -> Ranking:
    """Rank rows, with ties sharing the lowest rank and leaving gaps. Without ties this is the row number."""
    return custom_ranking(lambda pos: pos.before + 1, *order, within=within)


def average_rank(*order: SortKey | str, within: Sequence[str] = ()) -> Ranking:
    """Rank rows, with ties sharing the mean of their positions, as rank correlations require."""
    return custom_ranking(
        lambda pos: (pos.before + 1 + pos.through) / 2, *order, within=within
    )


def in_top_fraction(
    denominator: int, *order: SortKey | str, within: Sequence[str] = ()
) -> Ranking:
    """Flag rows that are strictly preceded by less than ``1 / denominator`` of their group."""
    return custom_ranking(
        lambda pos: pos.before * denominator < pos.size, *order, within=within
    )


def ntile(
    num_buckets: int, *order: SortKey | str, within: Sequence[str] = ()
) -> Ranking:
    """Assign equal buckets numbered from 1, with extra rows in the first buckets. The order must have no ties."""

    def assign_bucket(pos: RankPosition) -> Column:
        before = pos.before
        size = floor(pos.size / num_buckets)
        remainder = pos.size % num_buckets
        index = when(before < remainder * (size + 1), before / (size + 1)).otherwise(
            (before - remainder) / size
        )
        return (floor(index) + 1).cast("int")

    return custom_ranking(assign_bucket, *order, within=within)


def running_total(
    weight: str, *order: SortKey | str, within: Sequence[str] = ()
) -> Ranking:
    """Compute the cumulative sum of ``weight`` within each group, including rows tied with the current row."""
    return custom_ranking(lambda pos: pos.through, *order, within=within, weight=weight)


def with_rankings(df: DataFrame, **rankings: Ranking) -> DataFrame:
    """Add one column per ranking. The input is materialised and sampled once for all rankings."""
    # ``_all`` is a constant grouping key for rankings with no grouping columns.
    ranked_df, size_bytes = materialise_with_size(df.withColumn("_all", lit(True)))
    if size_bytes > int(
        df.sparkSession.conf.get(
            SLICE_THRESHOLD_CONF, str(_DEFAULT_SLICE_THRESHOLD_BYTES)
        )
    ):
        ranked_df = _rank_in_slices(ranked_df, rankings)
    else:
        ranked_df = ranked_df.withColumns(
            {
                name: ranking.value(_unsliced_position(ranking))
                for name, ranking in rankings.items()
            }
        )
    return ranked_df.select(*df.columns, *rankings)


def compute_medians(df: DataFrame, column: str, within: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values, averaging the middle two for an even count."""

    def is_middle(pos: RankPosition) -> Column:
        return pos.size.between(pos.before * 2, pos.through * 2)

    value_counts_df = df.filter(isnotnull(column)).groupBy(*within, column).count()
    return (
        with_rankings(
            value_counts_df,
            _middle=custom_ranking(is_middle, column, within=within, weight="count"),
        )
        .filter("_middle")
        .groupBy(*within)
        .agg(((F.min(column) + F.max(column)) / 2).alias("median"))
    )


def _weight_column(ranking: Ranking) -> Column:
    return col(ranking.weight) if ranking.weight else lit(1)


def _position_in_partition(partition: WindowSpec, ranking: Ranking) -> RankPosition:
    """Return a row's position within its window partition."""
    sort_exprs = [
        desc_nulls_first(column) if is_desc else asc_nulls_last(column)
        for column, is_desc in ranking.order
    ]
    window = partition.orderBy(*sort_exprs)
    total = F.sum(_weight_column(ranking))
    through = total.over(window)
    if ranking.weight:
        before = through - total.over(
            window.rangeBetween(Window.currentRow, Window.currentRow)
        )
    else:
        before = F.rank().over(window).cast("bigint") - 1
    return RankPosition(
        before,
        through,
        total.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    )


def _unsliced_position(ranking: Ranking) -> RankPosition:
    return _position_in_partition(Window.partitionBy("_all", *ranking.within), ranking)


def _rank_in_slices(base_df: DataFrame, rankings: Mapping[str, Ranking]) -> DataFrame:
    """Compute the rankings with one shuffle per distinct sort order, however many rankings share it."""
    spark = base_df.sparkSession
    sort_keys = {
        ranking.order: _build_sort_struct(ranking.order)
        for ranking in rankings.values()
    }
    num_boundaries = min(
        _BOUNDARIES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_BOUNDARIES
    )
    boundaries = dict(
        zip(
            sort_keys,
            _sample_boundaries(base_df, list(sort_keys.values()), num_boundaries),
        )
    )
    salt = when(
        col("_slice") % 2 == 1, pmod(xxhash64(*base_df.columns), lit(num_boundaries))
    )

    def assign_slices(df: DataFrame, order: tuple[SortKey, ...]) -> DataFrame:
        return _with_slice_id(
            df, sort_keys[order], boundaries[order], num_boundaries
        ).withColumn("_scatter", salt)

    # Materialise the counts, or Spark would estimate them to be as large as the input and use a shuffle join.
    counts_df = materialise(
        union_all(
            _compute_slice_counts(
                assign_slices(base_df, ranking.order), ranking
            ).select(struct("*").alias(name))
            for name, ranking in rankings.items()
        )
    )
    ranked_df = base_df
    for order in sort_keys:
        ranked_df = assign_slices(ranked_df, order)
        for name, ranking in rankings.items():
            if ranking.order == order:
                ranked_df = _add_ranking(
                    ranked_df,
                    counts_df.filter(isnotnull(name)).select(f"{name}.*"),
                    name,
                    ranking,
                )
    return ranked_df


def _build_sort_struct(order: Sequence[SortKey]) -> Column:
    """Encode the sort order as one struct that sorts ascending. Nulls sort first in struct fields."""
    fields = []
    for column, is_desc in order:
        fields += [negative(column)] if is_desc else [isnull(column), col(column)]
    return struct(*[field.alias(f"part{index}") for index, field in enumerate(fields)])


def _sample_boundaries(
    df: DataFrame, keys: Sequence[Column], num_boundaries: int
) -> list[Column]:
    """Return a literal array of evenly spaced boundaries for each sort key, from one sample of bounded size."""
    sample_size = num_boundaries * _SAMPLES_PER_BOUNDARY
    sample_df = df.sample(sample_size / max(df.count(), sample_size), seed=0)
    boundaries_df = sample_df.agg(
        *[
            F.filter(
                sort_array(collect_list(key)),
                lambda _, index: index % _SAMPLES_PER_BOUNDARY == 0,
            )
            for key in keys
        ]
    ).toDF(*[f"cuts{index}" for index in range(len(keys))])
    # Serialising to JSON embeds thousands of boundaries of any type in the plan as a literal in a single call.
    json_values = boundaries_df.select(*map(to_json, boundaries_df.columns)).collect()[
        0
    ]
    return [
        from_json(lit(value), field.dataType)
        for value, field in zip(json_values, boundaries_df.schema)
    ]


def _with_slice_id(
    df: DataFrame, key: Column, boundaries: Column, num_boundaries: int
) -> DataFrame:
    """Add ``_slice``, which increases with the key. It is odd on a boundary and even between boundaries."""
    row_key = col("_key")

    def to_slice_id(insertion_index: Column) -> Column:
        return insertion_index * 2 - get(boundaries, insertion_index - 1).eqNullSafe(
            row_key
        ).cast("int")

    # Make the ID non-nullable, or every join on it would add a null filter that repeats the search.
    slice_id = coalesce(
        search_sorted(boundaries, row_key, num_boundaries, then=to_slice_id), lit(0)
    )
    return df.withColumn("_key", key).withColumn("_slice", slice_id)


def _build_group_key(ranking: Ranking) -> Column:
    """Combine the grouping columns into a struct for use as a null-safe join key."""
    return struct("_all", *ranking.within).alias("_group")


def _compute_slice_counts(sliced_df: DataFrame, ranking: Ranking) -> DataFrame:
    """For each group and slice, count the rows in the slice, in preceding slices, and in the whole group."""
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        sliced_df.groupBy(_build_group_key(ranking), "_slice")
        .agg(F.sum(_weight_column(ranking)).alias("_in_slice"))
        .withColumn("_before", zeroifnull(F.sum("_in_slice").over(preceding_window)))
        .withColumn("_size", F.sum("_in_slice").over(group_window))
    )


def _add_ranking(
    sliced_df: DataFrame, counts_df: DataFrame, name: str, ranking: Ranking
) -> DataFrame:
    local_pos = _position_in_partition(
        Window.partitionBy("_slice", "_scatter", *ranking.within), ranking
    )
    global_pos = RankPosition(
        before=col("_before") + local_pos.before,
        through=col("_before")
        + when(isnull("_scatter"), local_pos.through).otherwise(col("_in_slice")),
        size=col("_size"),
    )
    joined_df = sliced_df.select("*", _build_group_key(ranking)).join(
        counts_df, ["_group", "_slice"]
    )
    return joined_df.select(*sliced_df.columns, ranking.value(global_pos).alias(name))
