"""Deduplicate and filter rows by key.

Deduplication uses an aggregation rather than a window: each task partially aggregates its rows before
the shuffle, so a skewed key with a third of the input costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by

_MAX_PUSHED_KEYS = 1000


def get_first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the full row with the lowest ``order_by`` per key, including nulls. Tied rows must be identical."""
    return _select_row_per_key(df, keys, order_by, min_by)


def get_last_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the full row with the highest ``order_by`` per key, including nulls. Tied rows must be identical."""
    return _select_row_per_key(df, keys, order_by, max_by)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``.

    A short key list is pushed down as a filter so the scan can skip row groups. A long one uses a semi join.
    """
    values = [row[0] for row in keys_df.select(key).take(_MAX_PUSHED_KEYS + 1)]
    return (
        df.filter(col(key).isin(values))
        if len(values) <= _MAX_PUSHED_KEYS
        else df.join(keys_df, key, "left_semi")
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    agg_fn: Callable[[str, str], Column],
) -> DataFrame:
    # Aggregating each column separately allows a hash aggregate for numeric rows; a struct would force a sort.
    agg_exprs = [
        agg_fn(column, order_by).alias(column)
        for column in df.columns
        if column not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)
