"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from factorsieve.jobs import JOBS_BY_NAME
from factorsieve.models.bad_ticks import score_bars
from factorsieve.operators.ordering import SLICE_THRESHOLD_CONF, rank, with_rankings
from factorsieve.quality.feeds import find_feed_violations
from factorsieve.sources.market import MarketData, MarketStore
from factorsieve.sources.schemas import DAILY_PRICES, FEED_BARS
from tests.support import (
    make_large_scale_session,
    assert_same_table,
    make_close_rows,
    make_listing_tables,
    weekdays,
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, samples):
    """Return a function that gets the untruncated physical plan of a job by name."""

    def get_job_plan(name: str, large: bool = False) -> str:
        session = make_large_scale_session(spark) if large else spark.newSession()
        session.conf.set("spark.sql.maxMetadataStringLength", 1000)
        return get_physical_plan(JOBS_BY_NAME[name](session, str(samples / "sf0.001")))

    return get_job_plan


@pytest.mark.parametrize(
    "name",
    [
        "rolling_volatility",
        "daily_returns",
        "intramonth_returns",
        "compound_returns",
        "ewma_volatility",
        "max_drawdown",
        "point_in_time_valuation",
        "trailing_year_fundamentals",
        "earnings_beat_streaks",
    ],
)
def test_per_security_jobs_shuffle_once_and_stay_in_the_jvm(plan, name):
    plan_text = plan(name)
    assert len(re.findall(r"\bExchange ", plan_text)) == 1
    assert not re.search("Python|Arrow|Pandas", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "momentum_screen",
        "value_screen",
        "composite_score",
        "earnings_surprise",
        "sector_attribution",
        "earnings_season_scorecard",
        "factor_information_coefficients",
        "capped_sector_weights",
        "post_earnings_drift",
    ],
)
def test_large_inputs_avoid_single_partitions_cross_joins_and_forced_broadcasts(
    plan, name
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Broadcast", plan(name, large=True)
    )


@pytest.mark.parametrize("name", ["watchlist_volatility", "sector_monthly_returns"])
def test_price_scan_pushes_down_lookback_filter_and_prunes_columns(plan, name):
    (scan,) = [
        line for line in plan(name).splitlines() if "daily_prices.parquet" in line
    ]
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(date,2024", scan)
    assert (
        "ReadSchema: struct<security_id:bigint,date:date,adj_close:decimal(12,4)>"
        in scan
    )


@pytest.mark.parametrize(
    "name", ["sector_attribution", "sector_monthly_returns", "approx_return_quantiles"]
)
def test_only_dimension_tables_are_broadcast(plan, name):
    assert re.findall(r"Build\w+|SortMergeJoin", plan(name)) == [
        "BuildRight",
        "BuildRight",
    ]


def test_watchlist_filter_is_pushed_down_to_price_scan(plan):
    assert re.search(
        r"daily_prices.parquet.*PushedFilters: .*In\(security_id",
        plan("watchlist_volatility"),
    )


def test_rankings_with_same_ordering_share_one_shuffle(spark):
    session = spark.newSession()
    session.conf.set(SLICE_THRESHOLD_CONF, -1)
    teams = session.range(1000).selectExpr("id", "id % 3 AS team")
    plan_text = get_physical_plan(
        with_rankings(teams, overall=rank("id"), in_team=rank("id", within=["team"]))
    )
    assert len(re.findall(r"\bExchange ", plan_text)) == 1


def test_bar_scoring_uses_adaptive_skew_join_for_hot_symbol(spark, market):
    session = make_large_scale_session(spark)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    ohlcv_exprs = [
        f"double(id) AS {column}"
        for column in ("open", "high", "low", "close", "volume")
    ]
    feed = session.range(0, 20_000, 1, 4).selectExpr(
        "if(id % 10 = 0, string(id), 'HOT') AS symbol",
        "TIMESTAMP_NTZ '2025-08-01' AS ts",
        *ohlcv_exprs,
        "id AS seq",
    )
    data = MarketData(
        session,
        market(
            **make_listing_tables(HOT="X"),
            daily_prices=make_close_rows(1, weekdays("2025-01-06", 3), [1, 2, 3]),
        ),
    )
    scores = score_bars(feed, data.prices, data.securities)
    assert len(scores.collect()) == 20_000
    assert "skew=true" in get_physical_plan(scores)


def test_store_lookback_prunes_year_partitions(spark, samples):
    store = MarketStore.copy_of(
        MarketData(spark, str(samples / "sf0.001")), tables=[DAILY_PRICES]
    )
    for recent_prices in (
        store.prices_since(date(2025, 6, 1)),
        store.prices_in([date(2025, 6, 1)]),
    ):
        assert re.search(
            r"PartitionFilters: \[[^]]*year#\d+ >?= 2025",
            get_physical_plan(recent_prices),
        )
        assert_same_table(
            recent_prices.toArrow(),
            store.prices.where("date >= '2025-06-01'").toArrow(),
        )


@pytest.mark.parametrize("delivered", [10.0, 5.0])
def test_restatement_merge_into_new_store_writes_prices_once(
    spark, market, tmp_path, delivered
):
    bar = {"symbol": "A", "ts": "2025-01-06 16:00", "close": delivered, "seq": 1}
    data_dir = market(
        **make_listing_tables(A="X"),
        daily_prices=make_close_rows(1, ["2025-01-06"], [10]),
        feed_bars=[bar],
    )
    for _ in range(2):
        assert (
            JOBS_BY_NAME["merge_restated_prices"](spark, data_dir, str(tmp_path))
            .first()
            .adj_close
            == delivered
        )
    assert [path.name for path in (tmp_path / "daily_prices").iterdir()] == [
        "00000001-snapshot"
    ]


def test_frozen_price_report_sorts_and_shuffles_once_without_aggregates_or_joins(plan):
    plan_text = plan("frozen_price_report", large=True)
    assert re.findall(r"\b(Sort|Exchange|\w*Aggregate|\w+Join)\b", plan_text) == [
        "Sort",
        "Exchange",
    ]


def test_store_profiling_does_not_expand_rows(plan):
    assert "Expand" not in plan("create_market_store")


def test_feed_validation_scans_once_and_shuffles_only_violations_by_seq(
    spark, odd_market
):
    data = MarketData(spark, odd_market)
    plan_text = get_physical_plan(
        find_feed_violations(data.read(FEED_BARS), FEED_BARS, data.securities)
    )
    assert len(re.findall(r"FileScan parquet \[symbol", plan_text)) == 1
    assert plan_text.rindex("Exchange hashpartitioning") < plan_text.index(
        "Generate explode"
    )
