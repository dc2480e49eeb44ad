"""Window specifications and helpers for per-security time series."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, struct


def security_window(
    order_col: str = "date", security: str = "security_id"
) -> WindowSpec:
    """Return a window partitioned by security and ordered by ``order_col``."""
    return Window.partitionBy(security).orderBy(order_col)


def trailing_window(
    rows: int, order_col: str = "date", security: str = "security_id"
) -> WindowSpec:
    """Return a per-security window of up to ``rows`` rows ending at the current row."""
    if rows < 1:
        raise ValueError("a frame must span at least one row")
    return security_window(order_col, security).rowsBetween(1 - rows, 0)


def expanding_window(order_col: str = "date") -> WindowSpec:
    """Return a per-security window covering the current row and all preceding rows."""
    return security_window(order_col).rowsBetween(Window.unboundedPreceding, 0)


def with_trailing_partial_aggregates(
    days: DataFrame, rows: int, **aggregates: Column
) -> tuple[DataFrame, list[Column]]:
    """Split a long trailing window into equal chunks and add partial aggregates for each chunk.

    Spark recomputes a sliding window frame for every row. Aggregating short chunks and then merging them
    takes about ``2 * sqrt(rows)`` steps instead of ``rows``. Unlike subtracting cumulative sums, this
    prevents a large outlier from degrading the precision of later windows.

    Returns the DataFrame and one struct column per chunk, newest first. A chunk that falls entirely
    before the security's first row is null.
    """
    num_chunks = max(
        divisor for divisor in range(1, math.isqrt(rows) + 1) if rows % divisor == 0
    )
    chunk_size = rows // num_chunks
    current_chunk = struct(
        *[
            aggregate.over(trailing_window(chunk_size)).alias(name)
            for name, aggregate in aggregates.items()
        ]
    )
    lagged_chunks = {
        f"_run{offset}": lag("_run0", offset * chunk_size).over(security_window())
        for offset in range(1, num_chunks)
    }
    return days.withColumn("_run0", current_chunk).withColumns(lagged_chunks), [
        col(name) for name in ("_run0", *lagged_chunks)
    ]
