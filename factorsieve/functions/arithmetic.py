"""Arithmetic on prices and per-share amounts, which are stored with four decimal places.

Ranks and labels depend on exact ties, so these helpers avoid floating-point representation
error when dividing. A null or zero divisor always returns null.
"""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    product,
    rint,
    signum,
    try_divide,
)

from factorsieve.conventions import TRADING_DAYS_PER_YEAR

TICKS_PER_UNIT = 10_000


def as_column(value: Column | str) -> Column:
    """Convert a column or column name to a Column, as built-in Spark functions do."""
    return col(value) if isinstance(value, str) else value


def to_ticks(amount: Column | str) -> Column:
    """Convert a four-decimal amount to whole ticks of 0.0001, which a double represents exactly."""
    return rint(as_column(amount).cast("double") * TICKS_PER_UNIT)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the double nearest to the exact quotient of two amounts, so 3.3 / 1.1 equals 3 / 1."""
    return try_divide(to_ticks(numerator), to_ticks(denominator))


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """Return the relative change from ``previous`` to ``current`` as a fraction."""
    return ratio(current, previous) - 1


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Divide two amounts with exact half-away-from-zero rounding to at most three decimal places.

    The scaled numerator is still an integer that a double represents exactly, so rounding ties are
    preserved. This is much cheaper than decimal division, which matters on daily data.
    """
    scaled = try_divide(to_ticks(numerator) * 10**decimals, to_ticks(denominator))
    return (scaled + signum(scaled) * 0.5).cast("bigint") / 10**decimals


def to_percent(fraction: Column, decimals: int) -> Column:
    """Convert a decimal fraction to a percentage, rounded half away from zero and cast to double."""
    return (F.round(fraction, decimals + 2) * 100).cast("double")


def percent_change(
    current: Column | str, previous: Column | str, decimals: int
) -> Column:
    """Return the relative change from ``previous`` to ``current`` as an exactly rounded percentage."""
    return to_percent(try_divide(current, previous) - 1, decimals)


def compound_returns(returns: Column | str, window: WindowSpec) -> Column:
    """Compound the non-null returns in the window frame."""
    return product(as_column(returns) + 1).over(window) - 1


def clamp(value: Column | str, limit: Column | float) -> Column:
    """Clamp a non-null value to the range ``[-limit, limit]``."""
    return greatest(least(value, lit(limit)), lit(-limit))


def annualised_pct(
    daily_stddev: Column, periods: int = TRADING_DAYS_PER_YEAR
) -> Column:
    """Annualise a daily standard deviation and express it as a percentage."""
    return daily_stddev * (math.sqrt(periods) * 100)
