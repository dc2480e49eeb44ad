"""Daily and monthly returns from adjusted closes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    product,
    when,
)

from factorsieve.factors.windows import security_window
from factorsieve.functions.arithmetic import relative_change
from factorsieve.functions.dates import month_start
from factorsieve.sources.market import MarketData

# Lower bound on daily growth factors, so one bad price cannot make a month's product zero or negative.
GROWTH_FLOOR = 0.01


def with_daily_return(prices: DataFrame) -> DataFrame:
    """Add ``previous_date`` and ``daily_return``, both based on the security's previous row.

    Nulls are not skipped or filled: a null price makes both that row's return and the next one null.
    """
    date_window = security_window()
    return (
        prices.withColumns(
            {
                "previous_date": lag("date").over(date_window),
                "_price": lag("adj_close").over(date_window),
            }
        )
        .withColumn("daily_return", relative_change("adj_close", "_price"))
        .drop("_price")
    )


def compute_valid_daily_returns(prices: DataFrame) -> DataFrame:
    """Compute ``daily_return`` over rows with a positive price, dropping rows where it is null."""
    return with_daily_return(prices.filter("adj_close > 0")).filter(
        "daily_return IS NOT NULL"
    )


def get_month_end_prices(prices: DataFrame) -> DataFrame:
    """Return each security's last price in each ``month`` as ``month_end_price``, even if it is null."""
    return prices.groupBy("security_id", month_start("date").alias("month")).agg(
        max_by("adj_close", "date").alias("month_end_price")
    )


def compute_calendar_month_returns(prices: DataFrame) -> DataFrame:
    """Compute ``monthly_return`` between consecutive calendar months whose month-end prices are both positive."""
    month_window = security_window("month")
    is_consecutive = lag("month").over(month_window) == add_months("month", -1)
    return (
        get_month_end_prices(prices)
        .withColumn(
            "opening_price",
            when(is_consecutive, lag("month_end_price").over(month_window)),
        )
        .filter("opening_price > 0 AND month_end_price > 0")
        .withColumn(
            "monthly_return", relative_change("month_end_price", "opening_price")
        )
    )


def compute_intramonth_returns(prices: DataFrame) -> DataFrame:
    """Compute the return from each month's first row to its last, excluding price changes between months."""
    return (
        prices.groupBy("security_id", month_start("date").alias("month"))
        .agg(
            count("*").alias("bar_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            min_by("adj_close", "date").alias("first_price"),
            max_by("adj_close", "date").alias("last_price"),
        )
        .withColumn("monthly_return", relative_change("last_price", "first_price"))
    )


def compound_monthly_returns(
    prices: DataFrame, floor: float = GROWTH_FLOOR
) -> DataFrame:
    """Compound daily returns into ``monthly_return``, clamping each growth factor to at least ``floor``."""
    return (
        with_daily_return(prices)
        .filter("daily_return IS NOT NULL")
        .groupBy("security_id", month_start("date").alias("month"))
        .agg(
            count("*").alias("return_count"),
            (product(greatest(col("daily_return") + 1, lit(floor))) - 1).alias(
                "monthly_return"
            ),
        )
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's daily return relative to its previous row, as a fraction."""
    returns_df = with_daily_return(MarketData(spark, data_dir).prices)
    return returns_df.select("security_id", "date", "previous_date", "daily_return")


def intramonth_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's first and last price of every month, and the return between them."""
    return compute_intramonth_returns(MarketData(spark, data_dir).prices)


def compound_returns(
    spark: SparkSession, data_dir: str, floor: float = GROWTH_FLOOR
) -> DataFrame:
    """Compound each security's daily returns into monthly returns, including price changes between months."""
    return compound_monthly_returns(MarketData(spark, data_dir).prices, floor)
