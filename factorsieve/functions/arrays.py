"""Helpers for using small array columns as lookup tables and vectors."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit, try_element_at, when


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal. Passing the values as JSON avoids one JVM call per value."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def search_sorted(
    sorted_array: Column,
    value: Column,
    max_length: int,
    then: Callable[[Column], Column] | None = None,
) -> Column:
    """Count the elements less than or equal to ``value`` in an ascending array, using binary search.

    ``then`` optionally transforms the count, and can reference it repeatedly without rerunning the search.
    """
    strides = lit(
        [1 << bit for bit in reversed(range(max(max_length, 1).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            try_element_at(sorted_array, next_index) <= value, next_index
        ).otherwise(index)

    return aggregate(strides, lit(0), advance, then)
