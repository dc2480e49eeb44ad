"""Invariant and edge-case tests for factor calculations."""

from datetime import date
from itertools import groupby, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr

from factorsieve.factors.momentum import rank_momentum_by_month
from factorsieve.factors.returns import with_daily_return
from factorsieve.factors.risk import deepest_drawdowns, max_drawdown, trailing_betas
from factorsieve.factors.valuation import point_in_time_valuation
from factorsieve.factors.volatility import (
    ewma_volatility,
    weighted_volatility,
    with_price_volatility,
)
from factorsieve.maintenance.splits import split_adjusted_prices
from factorsieve.quality.histories import frozen_price_report, price_gap_report
from factorsieve.sources.market import MarketData
from tests.support import assert_same_table, make_close_rows, rows, weekdays

DAILY_FACTORS = [
    with_daily_return,
    with_price_volatility,
    weighted_volatility,
    trailing_betas,
]


@pytest.mark.parametrize(
    "factor", [*DAILY_FACTORS, rank_momentum_by_month, deepest_drawdowns]
)
def test_factors_are_invariant_to_price_scale_and_row_order(spark, odd_market, factor):
    prices_df = MarketData(spark, odd_market).prices
    rescaled_df = prices_df.repartition(5).withColumn(
        "adj_close", expr("adj_close * (1 + security_id % 7)")
    )
    expected, actual = (
        factor(df).drop("adj_close", "month_end_price").toArrow()
        for df in (prices_df, rescaled_df)
    )
    assert_same_table(actual, expected)


@pytest.mark.parametrize("factor", [*DAILY_FACTORS, rank_momentum_by_month])
def test_factors_have_no_lookahead_bias(spark, odd_market, factor):
    prices_df = MarketData(spark, odd_market).prices
    cutoff = date(2025, 3, 1)
    full_history_df = factor(prices_df)
    before_cutoff_df = full_history_df.where(col(full_history_df.columns[1]) < cutoff)
    assert_same_table(
        before_cutoff_df.toArrow(),
        factor(prices_df.where(col("date") < cutoff)).toArrow(),
    )


@pytest.mark.parametrize("decay", [0.94, 0.3])
def test_ewma_volatility_matches_recursive_formula_over_sixty_years(
    spark, market, decay
):
    prices = pd.Series(np.random.default_rng(9).integers(90, 110, 16_000))
    data_dir = market(
        daily_prices=make_close_rows(1, weekdays("1962-01-01", len(prices)), prices)
    )
    expected = (
        np.sqrt(
            252
            * prices.pct_change()
            .dropna()
            .pow(2)
            .ewm(alpha=1 - decay, adjust=False)
            .mean()
        )
        * 100
    )
    actual = (
        ewma_volatility(spark, data_dir, decay).orderBy("date").toPandas().ewma_vol_pct
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-11)


def test_valuation_applies_45_day_reporting_lag(spark, market):
    data_dir = market(
        daily_prices=make_close_rows(1, ["2025-05-14", "2025-05-15"], [10, 10]),
        fundamentals=[{"security_id": 1, "fiscal_quarter": "2025-03-31", "eps": -2}],
    )
    assert rows(
        point_in_time_valuation(spark, data_dir).orderBy("date"), "pe_ratio"
    ) == [(None,), (-5.0,)]


def test_max_drawdown_ties_use_earliest_trough_and_latest_peak(spark, market):
    days = weekdays("2025-01-06", 9)
    prices = make_close_rows(
        1, days, [3.3, 3, 3.3, 1.1, 0, 1.1, 3.3, 9, 3]
    ) + make_close_rows(2, days[:2], [1, 2])
    assert sorted(rows(max_drawdown(spark, market(daily_prices=prices)))) == [
        (1, 1 / 3 - 1, "2025-01-08", "2025-01-09", "2025-01-14"),
        (2, 0.0, None, None, None),
    ]


def test_gap_report_merges_missing_rows_and_null_prices_across_weekend(spark, market):
    days = weekdays("2025-01-07", 8)
    prices = make_close_rows(1, days, [1] * 8) + make_close_rows(
        2, [days[1], days[2], days[4], days[5]], [None, 0, None, 5]
    )
    assert sorted(rows(price_gap_report(spark, market(daily_prices=prices)))) == [
        (2, "2025-01-08", "2025-01-08", 1, 1, False),
        (2, "2025-01-10", "2025-01-13", 2, 1, False),
        (2, "2025-01-15", "2025-01-16", 2, 0, True),
    ]


def test_null_price_does_not_end_frozen_price_run(spark, market):
    data_dir = market(
        daily_prices=make_close_rows(
            1, weekdays("2025-01-06", 10), [2, 2, None, 2, 3, 3, 2, 2, 2, None]
        )
    )
    assert sorted(rows(frozen_price_report(spark, data_dir, min_days=3))) == [
        (1, "2025-01-06", "2025-01-09", 3, 2.0, False),
        (1, "2025-01-14", "2025-01-16", 3, 2.0, True),
    ]


@pytest.mark.parametrize("min_days", [1, 2, 5])
def test_frozen_price_report_matches_brute_force_on_short_histories(
    spark, market, min_days
):
    days = weekdays("2025-01-06", 6)
    prices = []
    expected = []
    for security_id, closes in enumerate(product([1, 2, None], repeat=len(days))):
        prices += make_close_rows(security_id, days, closes)
        price_by_date = {
            str(day): price for day, price in zip(days, closes) if price is not None
        }
        for price, run in groupby(price_by_date, price_by_date.get):
            dates = list(run)
            if len(dates) >= min_days:
                expected.append(
                    (
                        security_id,
                        dates[0],
                        dates[-1],
                        len(dates),
                        price,
                        dates[-1] == max(price_by_date),
                    )
                )
    assert (
        sorted(
            rows(
                frozen_price_report(spark, market(daily_prices=prices[::-1]), min_days)
            )
        )
        == expected
    )


def test_split_detection_requires_sustained_move_and_supports_custom_ratios(
    spark, market
):
    price_paths = [
        [100, 50, 88],
        [100, 50, 100],
        [150, 100, 101],
        [700, 100, 99],
        [130, 10, 10],
    ]
    prices = [
        row
        for security_id, closes in enumerate(price_paths)
        for row in make_close_rows(security_id, weekdays("2025-01-06", 3), closes)
    ]
    data_dir = market(daily_prices=prices)

    def collect_splits(**options) -> list[tuple]:
        splits_df = split_adjusted_prices(spark, data_dir, **options).where(
            "split_ratio IS NOT NULL"
        )
        return sorted(rows(splits_df, "security_id", "split_ratio"))

    assert collect_splits() == [(2, 1.5), (3, 7.0)]
    assert collect_splits(sizes=[13]) == [(4, 13.0)]


def test_beta_is_null_only_when_market_variance_is_zero(spark, market):
    def get_latest_beta(closes: list) -> float | None:
        prices_df = MarketData(
            spark,
            market(
                daily_prices=make_close_rows(
                    1, weekdays("2025-01-06", len(closes)), closes
                )
            ),
        ).prices
        return trailing_betas(prices_df).orderBy(desc("date")).first().beta

    assert get_latest_beta(
        [f"{5e7 * 1.01**day:.4f}" for day in range(25)]
    ) == pytest.approx(1)
    assert get_latest_beta([2**day for day in range(25)]) is None


def test_prices_are_adjusted_for_splits_but_not_crashes(spark, market):
    data_dir = market(
        daily_prices=make_close_rows(
            1, weekdays("2025-01-06", 5), [100, 51, None, 30, 300]
        )
    )
    adjusted_df = split_adjusted_prices(spark, data_dir, lasting_days=1)
    assert rows(adjusted_df.orderBy("date"), "split_ratio", "adjusted_close") == [
        (None, 500.0),
        (2.0, 510.0),
        (None, 300.0),
        (0.1, 300.0),
    ]
