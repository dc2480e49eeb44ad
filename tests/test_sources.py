"""Tests for landing-zone file ingestion, SQL access and databases."""

import pytest
from pyspark.sql import functions as F

from factorsieve.sources.adhoc import run_sql_over_store
from factorsieve.sources.landed import (
    LANDED_COLUMN_NAMES,
    import_landed_feeds,
    read_landed,
    summarise_landed_bars,
)
from factorsieve.sources.market import MarketData
from factorsieve.sources.schemas import FEED_BARS, FEED_PROFILES, SECURITIES
from factorsieve.sources.table import Table
from tests.support import assert_same_table, collect_by_key, rows

# Synthetic vendor files. In each, the second and third records are deliberately corrupt.
LANDED_BARS = {
    "csv": [
        "symbol,ts,open,high,low,close,volume,seq",
        " a ,2024-09-29 02:30:00.000001,nan,Infinity,-inf,2.5,NaN,1",
        " a ,2024-09-30 16:00:00,1,1,1,bad,1,2",
        "cut off",
    ],
    "json": [
        '{"symbol": " a ", "ts": "2024-09-29T02:30:00.000001", "close": 2.5, "volume": "NaN", "seq": 1}',
        '{"symbol": " a ", "ts": "2024-09-30T16:00:00", "close": "bad", "seq": 2}',
        '{"symbol": "cut off',
    ],
}


@pytest.mark.parametrize("file_format", LANDED_BARS)
def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path, file_format):
    lines = LANDED_BARS[file_format]
    (tmp_path / "bars").write_text("\n".join(lines))
    landed = read_landed(
        spark, FEED_BARS, f"{tmp_path}/bars", file_format, f"{tmp_path}/quarantine"
    )
    quarantined = Table(spark, f"{tmp_path}/quarantine").read()
    assert {record.raw_record.strip("\n") for record in quarantined.collect()} == set(
        lines[-2:]
    )
    summary = collect_by_key(
        summarise_landed_bars(landed),
        "symbol",
        "good_rows",
        "malformed_rows",
        "last_ts",
        "max_close",
    )
    assert summary[" a "] == (1, 1, "2024-09-29 02:30:00.000001", 2.5)


# Synthetic vendor files extending those above. One added record has a deliberately corrupt open and one has no seq.
MALFORMED_BARS = {
    "csv": [*LANDED_BARS["csv"], "b,,bad,1,1,1,1,3", "b,,1,1,1,1,1,", "c,,1,1,1,1,1,4"],
    "json": [
        *LANDED_BARS["json"],
        '{"symbol": "b", "open": "bad", "seq": 3}',
        '{"symbol": "b"}',
        '{"symbol": null, "seq": null, "symbol": "c", "seq": 4}',
    ],
}


@pytest.mark.parametrize("file_format", MALFORMED_BARS)
def test_direct_read_without_copy_validates_all_fields(spark, tmp_path, file_format):
    landing_path = tmp_path / "bars"
    landing_path.write_text("\n".join(MALFORMED_BARS[file_format]))
    copied = read_landed(
        spark, FEED_BARS, str(landing_path), file_format, f"{tmp_path}/of_copied"
    )
    direct = read_landed(
        spark,
        FEED_BARS,
        str(landing_path),
        file_format,
        f"{tmp_path}/of_direct",
        keep_copy=False,
    )
    assert direct.good.inputFiles() == [landing_path.as_uri()]
    assert (direct.good.count(), direct.malformed.count()) == (2, 4)
    assert rows(direct.good.filter("symbol IS NOT NULL").select("symbol")) == [
        (" a ",),
        ("c",),
    ]
    for actual, expected in zip(direct, copied):
        assert_same_table(actual.toArrow(), expected.toArrow())


def test_profiles_allow_missing_and_extra_fields(spark, tmp_path):
    (tmp_path / "profiles").write_text(
        '{"symbol": "A", "marketCap": 5, "officers": [{"seq": 9}], "seq": 1}'
    )
    landed = read_landed(
        spark, FEED_PROFILES, f"{tmp_path}/profiles", "json", f"{tmp_path}/quarantine"
    )
    assert rows(landed.good) == [("A", None, None, 5.0, 1)]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_all_feeds_round_trip_through_landing_zone(
    spark, odd_market, tmp_path, file_format
):
    feeds = MarketData(spark, odd_market).feeds
    for feed, feed_df in feeds.items():
        feed_df.withColumnsRenamed(LANDED_COLUMN_NAMES).write.options(
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        ).save(f"{tmp_path}/landing/{feed.name}", format=file_format)
    (tmp_path / "landing/universe").write_text("A\n B\n\n")

    counts = import_landed_feeds(
        spark, f"{tmp_path}/data", f"{tmp_path}/landing", file_format
    )
    assert counts.agg(F.sum("malformed_rows")).first()[0] == 0
    assert rows(MarketData(spark, f"{tmp_path}/data").universe) == [("A",), (" B",)]
    for feed, feed_df in feeds.items():
        assert_same_table(
            MarketData(spark, f"{tmp_path}/data").read(feed).toArrow(),
            feed_df.toArrow(),
            feed.name,
        )


def test_sql_parameters_are_bound_not_interpolated(spark, odd_market, tmp_path):
    query_path = tmp_path / "ask.sql"
    query_path.write_text(
        "SELECT count(*) AS found, :as_of AS day\nFROM securities WHERE ticker = :ticker;\n"
    )

    def run_query(ticker: str) -> list[tuple]:
        return rows(
            run_sql_over_store(
                spark,
                odd_market,
                sql_file=str(query_path),
                parameters={"ticker": ticker},
            )
        )

    assert run_query("T1") == [(1, "2025-06-13")]
    # Simulate a SQL injection attempt.
    assert run_query("' OR '1' = '1") == [(0, "2025-06-13")]


def test_large_csv_without_multiline_records_is_read_in_parallel(spark, tmp_path):
    session = spark.newSession()
    landing_path = tmp_path / "bars.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    lines = [f"A,2024-09-30 16:00:00,1,1,1,1,1,{seq}" for seq in range(2000)]
    landing_path.write_text("\n".join([LANDED_BARS["csv"][0], *lines]))
    bars = read_landed(
        session,
        FEED_BARS,
        str(landing_path),
        "csv",
        f"{tmp_path}/malformed",
        line_breaks=False,
    ).good
    assert bars.count() == 2000
    assert len(bars.inputFiles()) > 2
