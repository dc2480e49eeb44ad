"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and replayed batches."""

from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from factorsieve.ingest.prices import append_prices
from factorsieve.sources.market import MarketData, compact_store
from factorsieve.sources.schemas import FEED_BARS, FEED_PROFILES, FEED_STATEMENTS
from factorsieve.streaming.job import REPLAY_BATCHES
from factorsieve.streaming.lateness import LateBarReport, stream_late_bar_report
from factorsieve.streaming.loading import (
    PriceAppend,
    SecurityUpsert,
    stream_price_append,
    stream_security_upsert,
)
from factorsieve.streaming.prices import LiveValuation, MonthlyBars, RollingVolatility
from factorsieve.streaming.quarters import EarningsAlerts, StatementPairing
from tests.odd_market import generate_edge_case_tables
from tests.support import (
    INF,
    assert_same_table,
    collect_by_key,
    make_listing_tables,
    run_on_markets,
    rows,
    run_sql,
    write_table,
)

SPECIFICATIONS = {
    PriceAppend: "stream_price_append",
    SecurityUpsert: "current_securities",
    MonthlyBars: "stream_monthly_bars",
    RollingVolatility: "stream_rolling_volatility",
    LiveValuation: "stream_live_valuation",
    LateBarReport: "stream_late_bar_report",
    EarningsAlerts: "stream_earnings_alerts",
    StatementPairing: "stream_statement_pairing",
}


def split_between_duplicates(records: list[tuple]) -> list[list[tuple]]:
    """Split records into three batches in arrival order, with each boundary between two duplicate rows."""
    records = sorted(records, key=lambda record: record[-1])
    duplicate_indices = [
        index
        for index in range(1, len(records))
        if records[index - 1][-1] == records[index][-1]
    ]
    boundaries = [
        0,
        duplicate_indices[len(duplicate_indices) // 5],
        duplicate_indices[len(duplicate_indices) // 2],
        len(records),
    ]
    return [records[start:end] for start, end in pairwise(boundaries)]


@pytest.mark.parametrize("job_type", SPECIFICATIONS)
def test_batch_replay_after_crash_is_idempotent(spark, odd_market, tmp_path, job_type):
    data = MarketData(spark, odd_market)
    input_dir = tmp_path / "inbox"
    job_dir = f"{tmp_path}/job"
    first_batch, second_batch, third_batch = split_between_duplicates(
        generate_edge_case_tables()[job_type.feed.name]
    )

    write_table(input_dir / "1.parquet", job_type.feed, first_batch)
    job_type(data, job_dir).catch_up(str(input_dir))

    crashing_job = job_type(data, job_dir)

    def write_and_crash(batch, label):
        job_type.write_batch(crashing_job, batch, label)
        raise RuntimeError("stopped before progress was saved")

    crashing_job.write_batch = write_and_crash
    write_table(input_dir / "2.parquet", job_type.feed, second_batch)
    with pytest.raises(StreamingQueryException, match="stopped before progress"):
        crashing_job.catch_up(str(input_dir))

    write_table(input_dir / "3.parquet", job_type.feed, third_batch)
    expected = run_sql(
        odd_market, "FROM {{streaming/" + SPECIFICATIONS[job_type] + "}}"
    )
    assert expected.num_rows > 0
    assert_same_table(
        job_type(data, job_dir)
        .run(str(input_dir))
        .select(expected.column_names)
        .toArrow(),
        expected,
    )


def test_replay_uses_multiple_batches_and_is_idempotent(spark, odd_market, tmp_path):
    first_result = stream_late_bar_report(spark, odd_market, str(tmp_path)).toArrow()
    assert_same_table(
        stream_late_bar_report(spark, odd_market, str(tmp_path)).toArrow(), first_result
    )
    assert len(list(tmp_path.glob("late_bar_report/*"))) == REPLAY_BATCHES


def test_security_upsert_preserves_existing_ids_and_assigns_unique_new_ids(
    spark, markets
):
    for data_dir, result in run_on_markets(spark, stream_security_upsert, markets):
        assert_same_table(
            result.drop("security_id"),
            run_sql(data_dir, "FROM {{streaming/current_securities}}"),
        )
        ticker_by_id = dict(
            zip(result["security_id"].to_pylist(), result["ticker"].to_pylist())
        )
        assert len(ticker_by_id) == result.num_rows
        assert (
            ticker_by_id.items()
            >= collect_by_key(
                MarketData(spark, data_dir).securities, "security_id", "ticker"
            ).items()
        )


def test_security_id_is_stable_across_updates_and_overlong_profile_is_quarantined(
    spark, market, tmp_path
):
    job = SecurityUpsert(MarketData(spark, market(universe=[("A",), ("Z",)])))
    write_table(tmp_path / "1.parquet", FEED_PROFILES, [("Z", "First", "X", None, 1)])
    first_id = job.run(str(tmp_path)).first().security_id
    updates = [
        ("A", "Other", "Y", None, 2),
        ("Z", "Second", "Y", None, 3),
        ("Z", "x" * 101, "Y", None, 4),
    ]
    write_table(tmp_path / "2.parquet", FEED_PROFILES, updates)
    securities = collect_by_key(
        job.run(str(tmp_path)), "ticker", "security_id", "company_name", "last_seq"
    )
    assert securities["Z"] == (first_id, "Second", 3)
    assert rows(job.quarantine.read(), "seq") == [(4,)]


def test_overflowing_bar_is_quarantined_and_next_bar_for_same_date_is_loaded(
    spark, market, tmp_path
):
    job = PriceAppend(
        MarketData(spark, market(**make_listing_tables(A="X"), universe=[("A",)]))
    )
    bars = [
        ("A", "2025-08-01", 1.0, 1.0, 1.0, close, 1.0, seq)
        for seq, close in enumerate([INF, 2.0, 3.0])
    ]
    write_table(tmp_path / "1.parquet", FEED_BARS, bars)
    assert rows(job.run(str(tmp_path)), "close") == [(2.0,)]
    assert rows(job.quarantine.read(), "seq", "close") == [(0, INF)]


def test_running_query_joins_statement_items_as_they_arrive(
    spark, empty_market, tmp_path
):
    job = StatementPairing(MarketData(spark, empty_market))
    write_table(
        tmp_path / "1.parquet",
        FEED_STATEMENTS,
        [("A", "income", "Net Income", "2025-03-31", 5.0, 1)],
    )
    query = job.start(str(tmp_path), processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        assert rows(job.result()) == []
        # Input files must appear atomically, so write to a name that Spark ignores and then rename.
        write_table(
            tmp_path / "_2",
            FEED_STATEMENTS,
            [("A", "balance", "Stockholders Equity", "2025-03-31", 50.0, 9)],
        )
        (tmp_path / "_2").rename(tmp_path / "2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.run(str(tmp_path))) == [("A", "2025-03-31", 5.0, 50.0, 0.1, 9)]


def test_price_stream_returns_only_its_own_rows_after_batch_append_and_compaction(
    spark, market, tmp_path
):
    def make_bar(day: int) -> tuple:
        return ("A", f"2025-08-0{day}", *[1.0] * 5, day)

    data_dir = market(
        **make_listing_tables(A="X"), universe=[("A",)], feed_bars=[make_bar(1)]
    )
    store_dir = f"{tmp_path}/store"
    input_dir = tmp_path / "inbox"
    append_prices(spark, data_dir, store_dir)
    write_table(input_dir / "1.parquet", FEED_BARS, [make_bar(1), make_bar(2)])
    assert rows(
        stream_price_append(spark, data_dir, store_dir, str(input_dir)), "date"
    ) == [("2025-08-02",)]
    compact_store(spark, store_dir)
    assert rows(
        stream_price_append(spark, data_dir, store_dir, str(input_dir)), "date"
    ) == [("2025-08-02",)]


def test_profile_batch_upserts_only_changed_securities(spark, market, tmp_path):
    job = SecurityUpsert(
        MarketData(
            spark,
            market(**make_listing_tables(A="X", B="X"), universe=[("A",), ("B",)]),
        )
    )
    write_table(tmp_path / "1.parquet", FEED_PROFILES, [("B", "Renamed", "X", None, 1)])
    assert collect_by_key(job.run(str(tmp_path)), "ticker", "company_name") == {
        "A": "A Ltd",
        "B": "Renamed",
    }
    assert rows(
        spark.read.parquet(f"{job.folder}/securities/00000002-upsert"), "ticker"
    ) == [("B",)]
