"""Edge-case tests for column expressions."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from factorsieve.functions.arithmetic import ratio, rounded_ratio
from factorsieve.functions.arrays import double_array_literal, search_sorted
from factorsieve.functions.conversion import (
    overflows,
    parse_decimal,
    parse_leading_date,
    cast_to_storage_type,
)
from factorsieve.functions.dates import subtract_months
from factorsieve.functions.labels import market_cap_tier
from factorsieve.session import create_local_df
from factorsieve.sources.schemas import MONEY, PER_SHARE, PRICE
from tests.support import INF, NAN, rows


def evaluate(spark, expression, data_type, values):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in rows(df.select(expression.alias("result")))]


def test_subtract_months_clamps_to_month_end():
    assert subtract_months(date(2024, 3, 31), 1) == date(2024, 2, 29)
    assert subtract_months(date(2024, 2, 29), 12) == date(2023, 2, 28)
    assert subtract_months(date(2025, 1, 15), 13) == date(2023, 12, 15)


def test_market_cap_tier_lower_bounds_are_inclusive(spark):
    market_caps = [None, NAN, 0.0, 1_999_999_999.0, 2e9, 1e10]
    assert evaluate(spark, market_cap_tier("value"), "double", market_caps) == [
        None,
        None,
        "small",
        "small",
        "mid",
        "large",
    ]


def test_storage_cast_rounds_half_away_from_zero_or_truncates(spark):
    values = [33.080002, 1.00005, -1.00005, -10.9, NAN, INF]
    assert evaluate(spark, cast_to_storage_type("value", PRICE), "double", values) == [
        33.08,
        1.0001,
        -1.0001,
        -10.9,
        None,
        None,
    ]
    assert evaluate(
        spark, cast_to_storage_type("value", LongType()), "double", values
    ) == [33, 1, -1, -10, None, None]


@pytest.mark.parametrize(
    ("stored_as", "largest", "too_large"),
    [
        (PRICE, 99999999.99994999, 99999999.99995),
        (PER_SHARE, 999999.9999499999, 999999.99995),
        (MONEY, 9999999999999998.0, 1e16),
        (LongType(), 2.0**63 - 1024, 2.0**63),
    ],
)
def test_overflow_is_detected_at_exact_type_boundary(
    spark, stored_as, largest, too_large
):
    values = [largest, -largest, too_large, -INF, NAN]
    assert evaluate(spark, overflows("value", stored_as), "double", values) == [
        False,
        False,
        True,
        True,
        None,
    ]
    assert evaluate(
        spark, cast_to_storage_type("value", stored_as), "double", [largest]
    ) != [None]


def test_parse_decimal_rounds_exactly_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        " 1.5 ": 1.5,
        "+.5": 0.5,
        "2.": 2.0,
        "-1.23455": -1.2346,
        "12E-1": 1.2,
    }
    valid_cases |= {"0e400": 0.0, "1e-999999999": 0.0}
    # Synthetic examples of the kinds of invalid values found in feeds.
    invalid_inputs = [
        "",
        "n/a",
        "1,23",
        "$1",
        "1\n",
        "NaN",
        "Infinity",
        "1d",
        "１",
        "1e6",
        "1e999999999999",
        None,
    ]
    assert evaluate(
        spark, parse_decimal("value", PER_SHARE), "string", valid_cases
    ) == list(valid_cases.values())
    assert set(
        evaluate(spark, parse_decimal("value", PER_SHARE), "string", invalid_inputs)
    ) == {None}


def test_parse_leading_date_requires_valid_date_prefix(spark):
    values = [
        "2024-02-29 00:00:00",
        "2025-02-30",
        "2025-3-31",
        " 2025-03-31",
        "0000-01-01",
        "2025",
        "NaT",
        None,
    ]
    assert (
        evaluate(spark, parse_leading_date("value"), "string", values)
        == ["2024-02-29"] + [None] * 7
    )


def test_ratio_is_identical_for_equivalent_fractions(spark):
    pairs = [
        (Decimal("3.3"), Decimal("1.1")),
        (Decimal("0.0003"), Decimal("0.0001")),
        (Decimal(1), Decimal(0)),
    ]
    ratios_df = create_local_df(
        spark, pairs, "a decimal(12,4), b decimal(12,4)"
    ).select(ratio("a", "b").alias("ratio"))
    assert rows(ratios_df) == [(3.0,), (3.0,), (None,)]


def test_rounded_ratio_matches_decimal_arithmetic_at_and_near_midpoints(spark):
    rng, tick = Random(3), Decimal("0.0001")
    pairs = []
    for _ in range(2000):
        divisor = (
            rng.choice([-1, 1])
            * rng.randrange(1, 10 ** rng.randrange(1, 7))
            * Decimal("0.02")
        )
        midpoint = rng.randrange(-(10**5), 10**5) * Decimal("0.01") + Decimal("0.005")
        pairs += [
            ((divisor * midpoint).quantize(tick) + offset, divisor)
            for offset in (-tick, 0, tick)
        ]
    ratios_df = create_local_df(
        spark, pairs, "a decimal(12,4), b decimal(10,4)"
    ).select(rounded_ratio("a", "b", 2).alias("r"))
    assert rows(ratios_df) == [
        (float((a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)),) for a, b in pairs
    ]


@pytest.mark.parametrize("ladder", [[], [2], [1, 2, 2, 2, 5], list(range(8))])
def test_search_sorted_matches_linear_scan(spark, ladder):
    values = [step / 2 for step in range(-1, 17)]
    actual = evaluate(
        spark,
        search_sorted(double_array_literal(ladder), col("value"), len(ladder)),
        "double",
        values,
    )
    assert actual == [sum(element <= value for element in ladder) for value in values]
