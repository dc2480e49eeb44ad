"""Tests for ingestion rules on handcrafted rows and for table state after reruns and failures."""

from datetime import date

import pytest
from factorsieve.ingest.prices import append_prices
from factorsieve.maintenance.late_actuals import merge_late_actuals
from factorsieve.maintenance.month_ends import refresh_month_end_prices
from factorsieve.maintenance.restatements import merge_restated_prices
from factorsieve.sources.market import MarketData, compact_store, create_market_store
from factorsieve.sources.schemas import FEEDS, STORED_TABLES, UNIVERSE
from factorsieve.sources.table import Table
from tests.support import (
    INF,
    NAN,
    assert_same_table,
    collect_by_key,
    make_close_rows,
    list_files,
    make_listing_tables,
    rows,
    write_table,
)


def feed(*records: tuple) -> list[tuple]:
    """Append an arrival sequence number to each record."""
    return [(*record, seq) for seq, record in enumerate(records)]


def make_bar(
    symbol: str, timestamp: str | None, close: float | None, volume: float = 100.0
) -> tuple:
    return (symbol, timestamp, 1.0, 2.0, 0.5, close, volume)


def symbols(*names: str) -> list[tuple]:
    return [(name,) for name in names]


def test_append_prices_keeps_and_validates_only_first_bar_per_day(spark, market):
    data_dir = market(
        **make_listing_tables(A="X", B="X"),
        universe=symbols("A", "B"),
        daily_prices=make_close_rows(1, ["2025-06-02"], [5])
        + make_close_rows(2, ["2025-06-02"], [6]),
        feed_bars=feed(
            make_bar("A", "2023-08-14 23:59:59", INF),
            make_bar("A", "2023-08-15 00:00:00", 33.080002, 10.9),
            make_bar("A", "2025-06-02 16:00:00", 99.0),
            make_bar("A", "2025-06-03 16:00:00", NAN, NAN),
            make_bar("A", "2025-06-03 09:00:00", INF),
            make_bar("A", None, INF),
            make_bar("B", "2025-06-02 16:00:00", 1e8),
            make_bar("B", "2025-06-03 16:00:00", 7.0),
        ),
    )
    prices_df = append_prices(spark, data_dir).orderBy("security_id", "date")
    assert rows(prices_df, "date", "adj_close", "volume", "is_new") == [
        ("2023-08-15", 33.08, 10, True),
        ("2025-06-02", 5.0, None, False),
        ("2025-06-03", None, None, True),
        ("2025-06-02", 6.0, None, False),
    ]


@pytest.fixture
def two_symbol_delivery(market):
    return market(
        universe=symbols("GOOD", "BAD"),
        feed_profiles=feed(
            ("GOOD", "Good", "Kept", 1.0), ("BAD", "Bad", "Never made", 1.0)
        ),
        feed_bars=feed(
            make_bar("GOOD", "2025-08-01", 1.0), make_bar("BAD", "2025-08-01", 1.0)
        ),
        feed_statements=feed(("GOOD", "income", "Basic EPS", "2025-06-30", 1.0)),
        feed_earnings=feed(
            ("GOOD", "2025-06-30", "1", "1"), ("BAD", "2025-06-30", "1", "10000000")
        ),
    )


LOADED_ROWS = [("GOOD", "Good", "Kept", 1, 1, 1, "2025-08-01", "2025-08-01", 1.0)]


class SimulatedFailure(Exception):
    pass


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (append_prices, "is_new"),
        (merge_restated_prices, "updated"),
        (merge_late_actuals, "was_filled"),
    ],
)
def test_jobs_are_idempotent(spark, odd_market, tmp_path, job, changed):
    def snapshot_tables():
        tables = [
            MarketData(spark, str(tmp_path)).table(spec) for spec in STORED_TABLES
        ]
        return [table.read().toArrow() for table in tables if table.exists()]

    assert not job(spark, odd_market, str(tmp_path)).filter(changed).isEmpty()
    first_snapshot = snapshot_tables()
    assert job(spark, odd_market, str(tmp_path)).filter(changed).isEmpty()
    for actual, expected in zip(snapshot_tables(), first_snapshot, strict=True):
        assert_same_table(actual, expected)


def test_repeated_store_creation_preserves_appended_data(spark, odd_market, tmp_path):
    expected_prices = (
        append_prices(spark, odd_market, str(tmp_path)).drop("is_new").toArrow()
    )
    create_market_store(spark, odd_market, str(tmp_path))
    files_before = list_files(tmp_path)
    create_market_store(spark, odd_market, str(tmp_path))
    assert list_files(tmp_path) == files_before

    assert compact_store(spark, str(tmp_path)).count() == 2
    assert_same_table(
        MarketData(spark, str(tmp_path)).prices.toArrow(), expected_prices
    )


def test_refresh_upserts_only_affected_months_without_double_counting(
    spark, market, tmp_path
):
    stored_tables = {
        **make_listing_tables(A="X"),
        "daily_prices": make_close_rows(1, ["2025-01-31", "2025-03-31"], [1, 3]),
    }
    late_bar = make_bar("A", "2025-03-03", 9.0)
    first_batch_dir = market(
        **stored_tables, feed_bars=feed(late_bar, make_bar("A", "2025-01-31", 9.0))
    )
    refresh_month_end_prices(spark, first_batch_dir, str(tmp_path))
    assert rows(
        spark.read.parquet(f"{tmp_path}/month_end_prices/*-upsert"), "month"
    ) == [("2025-03-01",)]

    second_batch_dir = market(
        **stored_tables, feed_bars=feed(late_bar, make_bar("A", "2025-04-01", INF))
    )
    refresh_month_end_prices(spark, second_batch_dir, str(tmp_path))
    files_before = list_files(tmp_path)
    month_end_df = refresh_month_end_prices(
        spark, second_batch_dir, str(tmp_path), date(2025, 8, 16)
    )
    assert list_files(tmp_path) == files_before
    assert collect_by_key(
        month_end_df, "month", "bar_count", "new_bars", "month_end_price"
    ) == {
        "2025-01-01": (1, 0, 1.0),
        "2025-03-01": (2, 1, 3.0),
        "2025-04-01": (1, 1, None),
    }
