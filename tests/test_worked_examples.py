"""Tests for research, portfolio and streaming jobs on small synthetic markets with hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from factorsieve import jobs
from tests.support import (
    INF,
    NAN,
    make_close_rows,
    make_listing_tables,
    rows,
    write_market,
)

MONTHS = [f"2024-{month:02d}-15" for month in range(1, 13)] + [
    "2025-01-15",
    "2025-02-15",
]
JANUARY = "2025-01-01"
FEBRUARY = "2025-02-01"
QUARTER = "2024-09-30"
SQRT_HALF = 0.5**0.5


def assert_rows(df, *expected: tuple) -> None:
    actual = sorted(rows(df), key=lambda row: [(value is None, value) for value in row])
    assert actual == [pytest.approx(row, abs=1e-9) for row in expected]


def make_five_security_market(months: int = 13, last_eps: float = 10) -> dict:
    """Build the market tables for securities A to E.

    In January, A to D have momentum 1, 1, 0 and -0.5, and returns 0.1, 0.3, 0 and -0.2. E has a null December close.
    """
    final_closes = [
        [200, 220, 110],
        [200, 260, 390],
        [100, 100, 100],
        [50, 40],
        [None, 100],
    ]
    price_series = [([100] * 11 + closes)[:months] for closes in final_closes]
    fundamentals = zip([10, 20, 5, last_eps], [110, 65, 20, 40], [1, 3, 1, 2])
    columns = (
        "security_id",
        "fiscal_quarter",
        "eps",
        "book_value_per_share",
        "shares_outstanding",
    )
    return {
        **make_listing_tables(A="X", B="X", C="Y", D="Y", E="Y"),
        "daily_prices": [
            row
            for key, closes in enumerate(price_series, 1)
            for row in make_close_rows(key, MONTHS[: len(closes)], closes)
        ],
        "fundamentals": [
            dict(zip(columns, (key, QUARTER, *values)))
            for key, values in enumerate(fundamentals, 1)
        ],
        "analyst_estimates": [
            (key, QUARTER, 1, eps)
            for key, eps in enumerate([1.1, 1.1, 1.05, 0.95, None], 1)
        ],
    }


@pytest.fixture(scope="module")
def january(tmp_path_factory) -> str:
    return write_market(
        tmp_path_factory.mktemp("january"), **make_five_security_market()
    )


@pytest.fixture(scope="module")
def february(tmp_path_factory) -> str:
    """Write market data through February, when A falls 50%, B rises 50%, C is flat, and D and E have no price."""
    return write_market(
        tmp_path_factory.mktemp("february"), **make_five_security_market(months=14)
    )


def test_momentum_quintiles_break_ties_by_id_and_may_be_empty(spark, january):
    expected = [
        (JANUARY, quintile, 1, ret, ret)
        for quintile, ret in enumerate([0.1, 0.3, 0, -0.2], 1)
    ]
    assert_rows(jobs.momentum_quintile_returns(spark, january), *expected)


def test_turnover_counts_securities_that_swap_quintiles(spark, february):
    january_rows = [(JANUARY, quintile, 1, 0, 1, 0, 1) for quintile in range(1, 5)]
    february_rows = [
        (FEBRUARY, 1, 1, 0, 1, 1, 1),
        (FEBRUARY, 2, 1, 0, 1, 1, 1),
        (FEBRUARY, 3, 1, 1, 0, 0, 0),
    ]
    assert_rows(
        jobs.momentum_quintile_turnover(spark, february), *january_rows, *february_rows
    )


def test_sector_tilt_benchmark_excludes_securities_without_momentum(spark, january):
    expected = [
        (JANUARY, decile, sector, 1, 1, 0.5) for decile, sector in enumerate("XXYY", 1)
    ]
    assert_rows(jobs.momentum_decile_sector_mix(spark, january), *expected)


def test_allocation_and_selection_sum_to_active_return(spark, january):
    # The portfolio holds only A, which returns 0.1 against a benchmark return of 0.05.
    attribution_df = jobs.allocation_selection_attribution(spark, january)
    assert_rows(
        attribution_df,
        (JANUARY, "X", 1, 0.5, 0.075, -0.1),
        (JANUARY, "Y", 0, 0.5, 0.075, 0),
    )


def test_information_coefficients_average_tied_ranks(spark, january):
    # Ranks for A to D: returns 3, 4, 2, 1; momentum and surprise 3.5, 3.5, 2, 1; value 1.5, 3, 1.5, 4.
    cross_products = {"momentum": 4.5, "surprise": 4.5, "value": -1.5}
    expected = [
        (factor, JANUARY, 4, product / (4.5 * 5) ** 0.5)
        for factor, product in cross_products.items()
    ]
    # December has no momentum yet. Return ranks match surprise ranks, and value ranks are 2.5, 4, 1, 2.5.
    expected += [
        ("surprise", "2024-12-01", 4, 1),
        ("value", "2024-12-01", 4, 2.25 / 4.5),
    ]
    assert_rows(jobs.factor_information_coefficients(spark, january), *sorted(expected))


def test_factor_premia_recover_exact_coefficients_at_minimum_sample_size(spark, market):
    premia_df = jobs.monthly_factor_premia(
        spark, market(**make_five_security_market(last_eps=0.625))
    )
    assert_rows(premia_df, (JANUARY, 4, -0.2, 0.1, 4, 1))


def test_tied_monthly_composite_scores_get_same_rank(spark, january):
    assert_rows(
        jobs.composite_score_history(spark, january),
        (JANUARY, 1, 1, 22, 0.1, 1, 4, 1, 6, 2),
        (JANUARY, 2, 1, 13, 0.1, 1, 2, 1, 4, 1),
        (JANUARY, 3, 0, 20, 0.05, 3, 3, 3, 9, 3),
        (JANUARY, 4, -0.5, 4, -0.05, 4, 1, 4, 9, 3),
    )


def test_composite_quintiles_use_next_month_returns_of_priced_securities(
    spark, february
):
    expected = [
        (FEBRUARY, quintile, 1, 1, ret, ret)
        for quintile, ret in enumerate([0.5, -0.5, 0], 1)
    ]
    assert_rows(jobs.composite_quintile_returns(spark, february), *expected)


def test_cross_factor_signals_at_threshold_boundaries(spark, january):
    assert_rows(
        jobs.cross_factor_signals(spark, january),
        ("A", 1, 22, 10, True, False, "confirmed"),
        ("B", 1, 13, 10, True, False, "confirmed"),
        ("C", 0, 20, 5, False, False, "unpriced beat"),
        ("D", -0.5, 4, -5, False, True, "value trap"),
    )


def test_equal_values_within_sector_have_zero_z_score(spark, january):
    z_signs = {
        ("A", "X"): (0, -1, 0),
        ("B", "X"): (0, 1, 0),
        ("C", "Y"): (1, -1, 1),
        ("D", "Y"): (-1, 1, -1),
    }
    expected = [
        (*key, *(SQRT_HALF * sign for sign in (*signs, sum(signs) / 3)))
        for key, signs in z_signs.items()
    ]
    assert_rows(jobs.sector_neutral_scores(spark, january), *expected)


def test_value_quadrants_split_at_medians(spark, january):
    assert_rows(
        jobs.deep_value_quadrants(spark, january),
        ("A", "X", 22, 2, 16.5, 3, "cheap book"),
        ("B", "X", 13, 4, 16.5, 3, "cheap earnings"),
        ("C", "Y", 20, 5, 16.5, 3, "premium"),
        ("D", "Y", 4, 1, 16.5, 3, "deep value"),
    )


def test_sector_returns_are_weighted_by_prior_month_market_cap(spark, january):
    assert_rows(
        jobs.cap_weighted_sector_returns(spark, january),
        ("2024-12-01", "X", 2, 1, 1, 4 / 7, 4 / 7),
        ("2024-12-01", "Y", 2, -1 / 3, -0.25, 3 / 7, -1 / 7),
        (JANUARY, "X", 2, 0.25, 0.2, 0.8, 0.2),
        (JANUARY, "Y", 2, -0.1, -0.1, 0.2, -0.02),
    )


def test_scorecard_has_four_grouping_levels_and_skips_unreported_quarters(
    spark, january
):
    sector_stats = {"X": (2, 2, 0, 1, 10), "Y": (2, 1, 1, 0.5, 0)}
    total_stats = (4, 3, 1, 0.75, 7.5)
    assert_rows(
        jobs.earnings_season_scorecard(spark, january),
        *[
            ("2024-07-01", "sector", sector, "(all)", *stats)
            for sector, stats in sector_stats.items()
        ],
        *[
            ("2024-07-01", "sector_tier", sector, "(none)", *stats)
            for sector, stats in sector_stats.items()
        ],
        ("2024-07-01", "tier", "(all)", "(none)", *total_stats),
        ("2024-07-01", "total", "(all)", "(all)", *total_stats),
    )


def test_trailing_year_requires_four_quarters_within_max_span_and_non_null_values(
    spark, market
):
    quarters = [
        "2023-03-31",
        "2023-06-30",
        "2023-09-30",
        "2023-12-31",
        "2024-03-31",
        "2024-07-27",
    ]
    financials = zip(
        quarters, [10, 10, 10, 10, 20, 20], [None, 1, 1, 1, 2, 2], [1, 1, 1, 0, 25, 25]
    )
    records = [
        (1, quarter, revenue, income, None, equity, None, 0.5)
        for quarter, revenue, income, equity in financials
    ]
    assert_rows(
        jobs.trailing_year_fundamentals(spark, market(fundamentals=records)),
        *[(1, quarter, *[None] * 6) for quarter in quarters[:3]],
        (1, "2023-12-31", 40, None, 2, None, None, None),
        (1, "2024-03-31", 50, 5, 2, 0.1, 0.2, 1),
        # The oldest quarter in this window ended 301 days earlier, exceeding the maximum span.
        (1, "2024-07-27", *[None] * 6),
    )


def test_dispersion_breaks_ties_by_first_sector(spark, market):
    dates = [f"2025-{month:02d}-{day}" for month in (1, 2, 3) for day in (10, 20)]
    prices = make_close_rows(1, dates, [10, 15, 10, 10, 10, 5]) + make_close_rows(
        2, dates, [10, 10, 20, 20, 10, None]
    )
    assert_rows(
        jobs.sector_dispersion(
            spark, market(**make_listing_tables(A="X", B="Y"), daily_prices=prices)
        ),
        (JANUARY, 2, 50 * SQRT_HALF, 50, "X", "Y", 1),
        (FEBRUARY, 2, 0, 0, "X", "X", 2),
        ("2025-03-01", 1, None, 0, "X", "X", 3),
    )


def test_beat_streaks_break_ties_by_recency_and_skip_unreported_quarters(spark, market):
    reports = [
        (1, month, 0, actual_eps)
        for month, actual_eps in zip(MONTHS, [1, 1, 0, 1, None, 1, -1])
    ]
    streaks_df = jobs.earnings_beat_streaks(
        spark, market(**make_listing_tables(A="X"), analyst_estimates=reports)
    )
    assert_rows(streaks_df, ("A", 6, 4, 2, MONTHS[3], MONTHS[5], 0))


def test_post_earnings_drift_requires_entry_within_seven_days_and_skips_null_prices(
    spark, market
):
    def make_prices(security_id: int, delay_days: int, closes: list) -> list[dict]:
        return make_close_rows(
            security_id,
            [
                date(2024, 9, 30) + timedelta(45 + delay_days + day)
                for day in range(len(closes))
            ],
            closes,
        )

    market_dir = market(
        analyst_estimates=[
            (security_id, QUARTER, 1, 1.05) for security_id in (1, 2, 3)
        ],
        daily_prices=make_prices(1, 0, [10, None, 1, 1, 1, 1, 15])
        + make_prices(2, 7, [10] * 6)
        + make_prices(3, 8, [10] * 6),
    )
    assert_rows(
        jobs.post_earnings_drift(spark, market_dir),
        ("beat", 5, 2, 0.25, 0.5 * SQRT_HALF, 0.5),
    )


def test_equal_volatilities_get_equal_weights_and_constant_prices_are_excluded(
    spark, market
):
    price_series = [
        [99, 100, 101],
        [198, 200, 202],
        [98, 100, 102],
        [5, 5, 5],
        [None, 5, None],
    ]
    dates = ["2025-01-06", "2025-01-07", "2025-01-08"]
    market_dir = market(
        daily_prices=[
            row
            for key, closes in enumerate(price_series, 1)
            for row in make_close_rows(key, dates, closes)
        ]
    )
    inverse_vol_sum = 2 / 15.87 + 1 / 31.75
    expected = [
        (JANUARY, key, vol, 1 / vol / inverse_vol_sum)
        for key, vol in enumerate([15.87, 15.87, 31.75], 1)
    ]
    assert_rows(jobs.inverse_volatility_weights(spark, market_dir), *expected)


@pytest.fixture(scope="module")
def delivered(tmp_path_factory) -> str:
    """Write a market whose feed has out-of-order bars for A, including one duplicate and one correction.

    The lookback period starts on 2023-08-15.
    """
    bar_events = [
        (17, 101.0, 1),
        (17, 101.0, 1),
        (14, 99.0, 2),
        (16, NAN, 3),
        (17, 50.0, 4),
        (15, 100.0, 5),
    ]
    bar_events += [(18, INF, 6)]
    bars = [
        ("A", f"2023-08-{day}", close, close, close, close, 10.0, seq)
        for day, close, seq in bar_events
    ]
    reports = [
        ("1", "1.05"),
        ("1", "0.95"),
        (" 1e0 ", "1.0501"),
        ("0", "1"),
        ("1", None),
    ]
    earnings = [
        ("A", month, *report, seq)
        for seq, (month, report) in enumerate(zip(MONTHS, reports))
    ]
    return write_market(
        tmp_path_factory.mktemp("delivered"),
        **make_listing_tables(A="X"),
        universe=[("a",), ("a",)],
        fundamentals=[
            {
                "security_id": 1,
                "fiscal_quarter": QUARTER,
                "eps": -5,
                "book_value_per_share": 0,
            }
        ],
        feed_bars=[
            *bars,
            ("A", None, *[1.0] * 5, 7),
            (None, "2023-08-20", *[1.0] * 5, 8),
        ],
        feed_earnings=[
            *earnings,
            ("A", MONTHS[0], "1", "9", 8),
            ("A", MONTHS[4], "1", "2", 9),
        ],
    )


def test_coverage_counts_duplicates_and_excludes_days_before_lookback(spark, delivered):
    coverage_df = jobs.universe_coverage(spark, delivered)
    assert_rows(
        coverage_df,
        ("A", False, True, 0, 8, 0, 7, 4, "2023-08-18"),
        ("a", True, False, 0, 0, 0, 0, 0, None),
    )


def test_streaming_monthly_bars_keep_first_bar_per_day(spark, delivered):
    assert_rows(
        jobs.stream_monthly_bars(spark, delivered),
        ("A", "2023-08-01", 5, 99, None, 101, 99, 50, None),
    )


def test_streaming_volatility_skips_non_finite_closes(spark, delivered):
    assert_rows(
        jobs.stream_rolling_volatility(spark, delivered),
        ("A", "2023-08-14", "2023-08-18", 3, 15.87),
    )


def test_live_valuation_applies_corrections_and_ignores_late_bars(spark, delivered):
    expected = ("A", str(datetime(2023, 8, 17)), 50, QUARTER, -10, None)
    assert_rows(jobs.stream_live_valuation(spark, delivered), expected)


def test_late_bars_are_distinguished_from_duplicates_and_corrections(spark, delivered):
    assert_rows(jobs.stream_late_bar_report(spark, delivered), ("A", 7, 1, 5, 1, 3, 3))


def test_earnings_alerts_use_first_valid_report_and_asymmetric_thresholds(
    spark, delivered
):
    assert_rows(
        jobs.stream_earnings_alerts(spark, delivered),
        ("A", "X", MONTHS[1], -5, "large miss", 1),
        ("A", "X", MONTHS[2], 5.01, "large beat", 2),
        ("A", "X", MONTHS[4], 100, "large beat", 9),
    )
