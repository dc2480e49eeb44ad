"""Screen tests with hand-calculated results, covering ties, nulls, thresholds, gaps and order of operations."""

from datetime import date

import pytest

from factorsieve.functions.dates import subtract_months
from factorsieve.screens.attribution import sector_attribution
from factorsieve.screens.composite import composite_score
from factorsieve.screens.earnings import earnings_surprise, latest_surprise
from factorsieve.screens.momentum import momentum_screen, peak_momentum
from factorsieve.screens.sector_returns import (
    sector_cumulative_returns,
    sector_monthly_returns,
    sector_return_heatmap,
    sector_return_matrix,
)
from factorsieve.screens.value import bounded_value_screen, value_screen
from factorsieve.screens.volatility import rolling_volatility, watchlist_volatility
from factorsieve.sources.table import Table
from tests.support import (
    INF,
    collect_by_key,
    make_close_rows,
    make_listing_tables,
    rows,
    weekdays,
)


def months_to_january_2025(count: int) -> list[date]:
    return [
        subtract_months(date(2025, 1, 15), offset) for offset in reversed(range(count))
    ]


def quarter_ends(count: int) -> list[date]:
    return [
        subtract_months(date(2024, 12, 31), 3 * offset)
        for offset in reversed(range(count))
    ]


def test_null_price_counts_as_row_in_volatility_window(spark, market):
    data_dir = market(
        **make_listing_tables(A=None),
        daily_prices=make_close_rows(
            1, weekdays("2024-01-01", 4), [100, 102, None, 98]
        ),
    )
    assert rows(rolling_volatility(spark, data_dir), "annualised_vol_pct") == [
        (None,),
        (22.23,),
        (22.23,),
        (31.75,),
    ]


def test_watchlist_volatility_window_restarts_at_lookback_cutoff(spark, market):
    prices = make_close_rows(
        1, weekdays("2024-01-01", 4), [100, 102, None, 98]
    ) + make_close_rows(2, ["2024-01-03"], [1])
    data_dir = market(**make_listing_tables(A="X", B="X"), daily_prices=prices)
    screen = watchlist_volatility(
        spark, data_dir, as_of=date(2025, 1, 2), watchlist=["A", "A", "a"]
    )
    assert rows(screen, "vol_pct") == [(None,), (None,), (44.9,)]


def test_volatility_window_spans_twenty_rows(spark, market):
    data_dir = market(
        **make_listing_tables(A="X"),
        daily_prices=make_close_rows(1, weekdays("2024-01-01", 21), [200] + [100] * 20),
    )
    assert rows(rolling_volatility(spark, data_dir), "annualised_vol_pct")[-2:] == [
        (338.06,),
        (0.0,),
    ]


def test_volatility_is_zero_for_large_constant_price_and_null_for_zero_mean(
    spark, market
):
    days = weekdays("2024-01-01", 30)
    prices = make_close_rows(1, days, ["99999999.9999"] * 30) + make_close_rows(
        2, days[:3], [0.1, 0.2, -0.3]
    )
    volatilities = rows(
        rolling_volatility(
            spark, market(**make_listing_tables(A="X", B="X"), daily_prices=prices)
        ),
        "annualised_vol_pct",
    )
    assert set(volatilities[1:30]) == {(0.0,)}
    assert volatilities[-1] == (None,)


def test_momentum_ranks_nulls_first_and_lags_by_rows_not_months(spark, market):
    months = months_to_january_2025(13)
    rising_prices = list(range(100, 113))
    months_with_gap = [
        month for month in months_to_january_2025(14) if month != date(2024, 6, 15)
    ]
    prices = [
        *make_close_rows(1, months, rising_prices),
        *make_close_rows(2, months, [price * 33 / 100 for price in rising_prices]),
        *make_close_rows(3, months[1:], rising_prices[1:]),
        *make_close_rows(4, months[:-1], rising_prices[:-1]),
        *make_close_rows(5, months_with_gap, [50] + [100] * 12),
    ]
    screen = momentum_screen(
        spark,
        market(
            **make_listing_tables(A="X", B="X", C="X", D="X", E="Y"),
            daily_prices=prices,
        ),
    )
    assert rows(screen, "ticker", "momentum_pct", "universe_rank", "sector_rank") == [
        ("C", None, 1, 1),
        ("E", 100.0, 2, 1),
        ("A", 11.0, 3, 2),
        ("B", 11.0, 3, 2),
    ]


def test_peak_momentum_uses_inclusive_bounds_and_drops_zero_base_after_ranking(
    spark, market
):
    days = [
        "2024-01-14",
        "2024-01-15",
        "2024-02-15",
        "2024-02-16",
        "2024-12-15",
        "2025-01-15",
        "2025-01-16",
    ]
    prices = make_close_rows(
        1, days, [500, 100, 125, 400, 150, 140, 900]
    ) + make_close_rows(2, days[2::3], [0, 10])
    screen = peak_momentum(
        spark,
        market(**make_listing_tables(A="X", B="Y"), daily_prices=prices),
        as_of=date(2025, 1, 15),
    )
    assert rows(screen) == [("A", "X", 20.0, 2, 1)]


@pytest.fixture
def value_market(market):
    latest_prices = [100, 100.02, 100, 300, 100, 100, None]
    eps_history = [[5], [5], [10, None], [2], [4, -1], [0], [5]]
    book_values = [50, None, -25, 100, 1, 1, 1]
    return market(
        **make_listing_tables(**dict.fromkeys("ABCDEFG", "X")),
        daily_prices=[
            row
            for security_id, price in enumerate(latest_prices, start=1)
            for row in make_close_rows(
                security_id, ["2025-01-02", "2025-01-03"], [7, price]
            )
        ],
        fundamentals=[
            {
                "security_id": security_id,
                "fiscal_quarter": quarter,
                "eps": eps,
                "book_value_per_share": book_value,
            }
            for security_id, (history, book_value) in enumerate(
                zip(eps_history, book_values), start=1
            )
            for quarter, eps in zip(quarter_ends(2), history)
        ],
    )


def test_value_screen_ranks_ratios_rounded_to_two_decimals(spark, value_market):
    columns = (
        "ticker",
        "pe_ratio",
        "pb_ratio",
        "sector_pe_rank",
        "sector_pb_rank",
        "pe_quintile",
    )
    assert rows(value_screen(spark, value_market), *columns) == [
        ("C", 10.0, -4.0, 1, 1, 1),
        ("A", 20.0, 2.0, 2, 2, 2),
        ("B", 20.0, None, 2, 4, 3),
        ("D", 150.0, 3.0, 4, 3, 4),
    ]


def test_bounded_value_screen_drops_a_null_book_value_after_bucketing(
    spark, value_market
):
    assert rows(bounded_value_screen(spark, value_market), "ticker", "pe_quintile") == [
        ("C", 1),
        ("A", 2),
    ]
    boundary_screen = bounded_value_screen(spark, value_market, low=20, high=150)
    assert collect_by_key(boundary_screen, "ticker", "pe_quintile") == {"A": 1, "D": 3}


REPORTS = [
    (1, 1.05),
    (1, 0.95),
    (1, 1),
    (1, None),
    (-0.5, -0.4),
    (10, 10.5004),
    (0, 0.2),
    (1, 0.98),
]


def test_surprise_labels_use_rounded_percentage(spark, market):
    estimates = [
        (1, quarter, *report) for quarter, report in zip(quarter_ends(8), REPORTS)
    ]
    screen = earnings_surprise(
        spark, market(**make_listing_tables(A="X"), analyst_estimates=estimates)
    )
    assert rows(screen, "surprise_pct", "trailing_4q_avg_surprise", "outcome")[
        ::-1
    ] == [
        (5.0, 0.05, "beat"),
        (-5.0, 0.0, "large miss"),
        (0.0, 0.0, "in-line"),
        (20.0, 0.025, "large beat"),
        (5.0, 0.1376, "beat"),
        (None, 0.2001, "large miss"),
        (-2.0, 0.1951, "miss"),
    ]


def test_latest_surprise_labels_use_unrounded_surprise(spark, market):
    # The nth security's history ends with the nth report.
    history = [(quarter, *report) for quarter, report in zip(quarter_ends(8), REPORTS)]
    estimates = [
        (security_id, *report)
        for security_id in range(1, 9)
        for report in history[:security_id]
    ]
    screen = latest_surprise(
        spark,
        market(
            **make_listing_tables(**dict.fromkeys("ABCDEFGH", "X")),
            analyst_estimates=estimates,
        ),
    )
    assert collect_by_key(screen, "ticker", "outcome") == {
        "A": "beat",
        "B": "large miss",
        "C": "miss",
        "D": "miss",
        "E": "large beat",
        "F": "large beat",
        "H": "miss",
    }


FOUR_DAYS = ["2024-01-02", "2024-01-31", "2024-02-01", "2024-02-29"]
END_OF_FEBRUARY = date(2024, 2, 29)
SECTOR_PRICES = [
    *make_close_rows(1, FOUR_DAYS, [100, 110, 200, 220]),
    *make_close_rows(2, FOUR_DAYS, [100, 130, 130, 130]),
    *make_close_rows(3, FOUR_DAYS, [100, 90, 90, 90]),
]


def test_attribution_excludes_returns_across_month_boundaries_and_averages_sectors(
    spark, market
):
    data_dir = market(
        **make_listing_tables(A="X", B="X", C="Y"), daily_prices=SECTOR_PRICES
    )
    assert rows(sector_attribution(spark, data_dir, END_OF_FEBRUARY)) == [
        ("X", "2024-02-01", 5.0, 2.5, 2.5, 26.0),
        ("Y", "2024-02-01", 0.0, 2.5, -2.5, -10.0),
        ("X", "2024-01-01", 20.0, 5.0, 15.0, 20.0),
        ("Y", "2024-01-01", -10.0, 5.0, -15.0, -10.0),
    ]


def test_compounded_sector_returns_include_returns_across_month_boundaries(
    spark, market
):
    data_dir = market(
        **make_listing_tables(A="X", B="X", C="Y"), daily_prices=SECTOR_PRICES
    )
    monthly = sector_monthly_returns(spark, data_dir, END_OF_FEBRUARY).toPandas()
    cumulative = sector_cumulative_returns(spark, data_dir, END_OF_FEBRUARY).toPandas()
    assert list(monthly.monthly_return_pct) == pytest.approx([20, 50, -10, 0])
    assert list(cumulative.cumulative_return_pct) == pytest.approx([20, -10, 80, -10])


def test_return_matrix_drops_months_missing_for_any_sector(spark, market, tmp_path):
    data_dir = market(
        **make_listing_tables(A="x.1", B="x.1", C="X.1"),
        daily_prices=SECTOR_PRICES[:-2],
    )
    cells = sector_return_matrix(spark, data_dir, END_OF_FEBRUARY, str(tmp_path))
    assert rows(cells, "month", "sector_name", "column_position") == [
        ("2024-01-01", "X.1", 1),
        ("2024-01-01", "x.1", 2),
    ]
    assert Table(spark, f"{tmp_path}/sector_return_matrix").read().columns == [
        "month",
        "1 X.1",
        "2 x.1",
    ]

    heatmap = sector_return_heatmap(spark, data_dir, END_OF_FEBRUARY)
    assert rows(heatmap, "sector_name", "m_2024_01", "m_2024_02") == [
        ("X.1", -10.0, None),
        ("x.1", 20.0, None),
    ]


@pytest.mark.parametrize(("last_price", "trailing"), [(0, -100.0), (-1, None)])
def test_total_loss_is_floored_only_when_compounding_daily_returns(
    spark, market, last_price, trailing
):
    data_dir = market(
        **make_listing_tables(A="X"),
        daily_prices=make_close_rows(1, FOUR_DAYS[:2], [100, last_price]),
    )
    assert sector_monthly_returns(
        spark, data_dir, END_OF_FEBRUARY
    ).first().monthly_return_pct == pytest.approx(-99)
    assert (
        sector_attribution(spark, data_dir, END_OF_FEBRUARY)
        .first()
        .trailing_12m_cum_return_pct
        == trailing
    )


def test_security_without_sector_counts_towards_composite_factor_ranks(spark, market):
    recent_prices = [130, 120, 110, 140, 150]
    eps_history = [[5], [10, -1], [2.5], [20], [50]]
    data_dir = market(
        **make_listing_tables(A="X", B="X", C="X", D=None, E="X"),
        daily_prices=[
            row
            for security_id, price in enumerate(recent_prices, start=1)
            for row in make_close_rows(
                security_id, months_to_january_2025(13), [100] * 11 + [price, 100]
            )
        ],
        fundamentals=[
            {"security_id": security_id, "fiscal_quarter": quarter, "eps": eps}
            for security_id, history in enumerate(eps_history, start=1)
            for quarter, eps in zip(quarter_ends(2), history)
        ],
        analyst_estimates=[
            (security_id, "2024-12-31", 0, eps)
            for security_id, eps in enumerate([0.1, 0.05, 0.2, 0.3], start=1)
        ],
    )
    columns = (
        "ticker",
        "momentum_rank",
        "value_rank",
        "earnings_rank",
        "composite_score",
        "composite_rank",
    )
    assert rows(composite_score(spark, data_dir), *columns) == [
        ("A", 2, 3, 3, 8, 1),
        ("B", 3, 2, 4, 9, 2),
        ("C", 4, 4, 2, 10, 3),
    ]


def descending_sort_key(value: float | None) -> float:
    return -INF if value is None else -value


@pytest.mark.parametrize(
    ("screen", "sort_key"),
    [
        (rolling_volatility, lambda row: (row.ticker, row.date)),
        (watchlist_volatility, lambda row: (row.ticker, row.date)),
        (momentum_screen, lambda row: row.universe_rank),
        (peak_momentum, lambda row: -row.momentum_pct),
        (value_screen, lambda row: (row.pe_ratio, row.ticker)),
        (bounded_value_screen, lambda row: row.pe_ratio),
        (latest_surprise, lambda row: row.surprise_pct),
        (
            earnings_surprise,
            lambda row: (
                date.max - row.fiscal_quarter,
                descending_sort_key(row.surprise_pct and abs(row.surprise_pct)),
            ),
        ),
        (
            sector_attribution,
            lambda row: (
                date.max - row.month,
                descending_sort_key(row.active_return_pct),
            ),
        ),
        (sector_monthly_returns, lambda row: (row.sector_name, row.month)),
        (sector_return_heatmap, lambda row: row.sector_name),
        (composite_score, lambda row: row.composite_rank),
    ],
)
def test_screen_output_is_sorted(spark, samples, screen, sort_key):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    keys = [sort_key(row) for row in screen(session, str(samples / "sf0.01")).collect()]
    assert len(keys) > 10
    assert keys == sorted(keys)
