"""Convert raw feed values to storage types without raising on invalid input."""

import math
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    nanvl,
    regexp_extract,
    trim,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from factorsieve.functions.arithmetic import as_column

BIGINT_LIMIT = 2.0**63

_NUMBER_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
_NAN_PATTERN = r"(?i)\A *nan *\z"
_LEADING_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}"


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true. Nulls count as false, so the result is never null."""
    return coalesce(reduce(or_, conditions), lit(False))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Feeds use NaN for missing values, but Spark sorts it above every other number."""
    return nanvl(value, lit(None))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite doubles with null."""
    return when(F.abs(value) < math.inf, as_column(value))


def overflows(value: Column | str, storage_type: DataType) -> Column:
    """Check whether a double overflows a decimal or bigint column. Infinities overflow; NaN does not.

    Comparing doubles is much cheaper than attempting the cast, so this check can run on entire feeds.
    """
    number = nan_to_null(value)
    if isinstance(storage_type, DecimalType):
        half_unit = Decimal(5).scaleb(-storage_type.scale - 1)
        return F.abs(number) >= float(
            10 ** (storage_type.precision - storage_type.scale) - half_unit
        )
    return (number >= BIGINT_LIMIT) | (number < -BIGINT_LIMIT)


def cast_to_storage_type(value: Column | str, storage_type: DataType) -> Column:
    """Cast to decimal (rounding half away from zero) or bigint (truncating). NaN and overflow return null."""
    return as_column(value).try_cast(storage_type)


def is_number_text(text: Column | str) -> Column:
    """Check whether a string is a decimal number, allowing surrounding spaces, a sign and an exponent."""
    return as_column(text).rlike(_NUMBER_PATTERN)


def is_missing_text(text: Column | str) -> Column:
    """Check whether a string represents a missing value: null or "NaN" (case-insensitive)."""
    return isnull(text) | as_column(text).rlike(_NAN_PATTERN)


def parse_decimal(text: Column | str, storage_type: DecimalType) -> Column:
    """Parse a string as a decimal, rounding from its exact digits. Return null if it is invalid or overflows."""
    trimmed = trim(text)
    # The decimal cast fails or is slow on extreme exponents, even when the value is zero.
    underflows = F.abs(trimmed.try_cast("double")) < 10.0 ** -(storage_type.scale + 1)
    return when(
        is_number_text(text), when(underflows, "0").otherwise(trimmed)
    ).try_cast(storage_type)


def parse_leading_date(text: Column | str) -> Column:
    """Parse a string's YYYY-MM-DD prefix, returning null if it is not a valid date."""
    return regexp_extract(text, _LEADING_DATE_PATTERN, 0).try_cast("date")
