"""Streaming price metrics: monthly bars, volatility and valuation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    dayofmonth,
    desc,
    element_at,
    expr,
    inline,
    lit,
    row_number,
    size,
    stddev_samp,
    struct,
    try_divide,
)

from factorsieve.factors.valuation import filter_quarters_with_eps, get_latest_quarter
from factorsieve.factors.volatility import ROLLING_WINDOW_DAYS
from factorsieve.folders import materialise
from factorsieve.functions.arithmetic import annualised_pct
from factorsieve.functions.conversion import finite_or_null
from factorsieve.functions.dates import month_start
from factorsieve.ingest.prices import normalise_bars, deduplicate_bars
from factorsieve.sources.market import MarketData
from factorsieve.sources.schemas import FEED_BARS
from factorsieve.streaming.job import TableJob


class MonthlyBars(TableJob):
    """Builds monthly bars from each day's first bar.

    State is one row per symbol and month with a slot per day, so a late bar updates the month it
    belongs to and a micro-batch rewrites only the affected months.
    """

    feed = FEED_BARS
    name = "monthly_bars"
    key = ("symbol", "month")
    columns = """symbol string, month date, bar_count bigint, first_close double, last_close double,
        high double, low double, volume double, monthly_return double"""

    def transform(self, df: DataFrame) -> DataFrame:
        bar = struct(
            "seq",
            *[
                finite_or_null(column).alias(column)
                for column in ("close", "high", "low", "volume")
            ],
        )
        first_bar_per_day = [
            expr(f"min(bar) FILTER (WHERE day = {day})") for day in range(1, 32)
        ]
        return (
            normalise_bars(df)
            .select(
                "symbol",
                month_start("date").alias("month"),
                dayofmonth("date").alias("day"),
                bar.alias("bar"),
            )
            .groupBy(*self.key)
            .agg(array_compact(array(*first_bar_per_day)).alias("bars"))
        )

    def write_batch(self, batch_df: DataFrame, batch_label: str) -> None:
        def add_ignoring_nulls(acc: Column, value: Column) -> Column:
            return coalesce(acc + value, acc, value)

        monthly_df = batch_df.select(
            *self.key,
            size("bars").alias("bar_count"),
            element_at("bars.close", 1).alias("first_close"),
            element_at("bars.close", -1).alias("last_close"),
            array_max("bars.high").alias("high"),
            array_min("bars.low").alias("low"),
            aggregate(
                "bars.volume", lit(None).cast("double"), add_ignoring_nulls
            ).alias("volume"),
        )
        self.output.upsert(
            monthly_df.withColumn(
                "monthly_return", try_divide("last_close", "first_close") - 1
            )
        )


class RollingVolatility(TableJob):
    """Stores each symbol's rolling window of recent closes alongside the volatility computed from it.

    A day evicted from the window can never re-enter it, so no other state is needed.
    """

    feed = FEED_BARS
    name = "current_volatility"
    key = ("symbol",)
    columns = """symbol string, first_date date, last_date date, price_count bigint, annualised_vol_pct double,
        frame array<struct<date: date, seq: bigint, close: double>>"""

    def transform(self, df: DataFrame) -> DataFrame:
        return normalise_bars(df).select(
            "symbol", "date", "seq", finite_or_null("close").alias("close")
        )

    def write_batch(self, batch_df: DataFrame, batch_label: str) -> None:
        incoming_df = materialise(_get_latest_days(batch_df))
        existing_df = self.output.read(matching=incoming_df.select("symbol")).select(
            "symbol", inline("frame")
        )
        coeff_of_variation = try_divide(stddev_samp("close"), avg("close"))
        self.output.upsert(
            _get_latest_days(incoming_df.unionByName(existing_df))
            .groupBy("symbol")
            .agg(
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                count("close").alias("price_count"),
                F.round(annualised_pct(coeff_of_variation), 2).alias(
                    "annualised_vol_pct"
                ),
                collect_list(struct("date", "seq", "close")).alias("frame"),
            )
        )

    def result(self) -> DataFrame:
        return super().result().drop("frame")


def _get_latest_days(bars_df: DataFrame) -> DataFrame:
    recency_rank = row_number().over(Window.partitionBy("symbol").orderBy(desc("date")))
    return (
        deduplicate_bars(bars_df)
        .withColumn("age", recency_rank)
        .filter(col("age") <= ROLLING_WINDOW_DAYS)
        .drop("age")
    )


class LiveValuation(TableJob):
    """Values each ticker at its latest quote. Corrections replace the quote; late-arriving older bars do not."""

    feed = FEED_BARS
    name = "live_valuation"
    key = ("ticker",)
    columns = """ticker string, quote_ts timestamp_ntz, price double, fiscal_quarter date,
        pe_ratio double, pb_ratio double"""

    def transform(self, df: DataFrame) -> DataFrame:
        quote = struct(col("ts").alias("quote_ts"), "seq", col("close").alias("price"))
        quotes_df = normalise_bars(df).filter(finite_or_null("close") > 0)
        return quotes_df.groupBy(col("symbol").alias("ticker")).agg(
            F.max(quote).alias("quote")
        )

    def write_batch(self, batch_df: DataFrame, batch_label: str) -> None:
        self.output.upsert(
            materialise(batch_df.select("ticker", "quote.*"))
            .join(self.data.securities, "ticker")
            .join(
                get_latest_quarter(filter_quarters_with_eps(self.data.fundamentals)),
                "security_id",
                "left",
            )
            .withColumn("pe_ratio", try_divide("price", "eps"))
            .withColumn("pb_ratio", try_divide("price", "book_value_per_share"))
        )


def stream_monthly_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Maintain monthly bars and month-to-date returns, assigning late bars to their event-time month."""
    return MonthlyBars(MarketData(spark, data_dir), output_dir).run(inbox_dir)


def stream_rolling_volatility(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Maintain each symbol's current 20-day volatility. Bars may arrive out of order."""
    return RollingVolatility(MarketData(spark, data_dir), output_dir).run(inbox_dir)


def stream_live_valuation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Maintain each security's P/E and P/B ratios from its latest streamed quote."""
    return LiveValuation(MarketData(spark, data_dir), output_dir).run(inbox_dir)
