"""Checks for gaps and stale prices in price histories, both of which distort the factors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
)

from factorsieve.factors.windows import security_window, expanding_window
from factorsieve.sources.market import MarketData


def find_price_gaps(prices: DataFrame) -> DataFrame:
    """Find consecutive trading days with a missing row or null price, starting from each security's first row.

    Trading days are the dates on which any security has a row. Gaps are derived from the distance to
    the security's next row, which avoids a cross join of securities and dates.
    """
    # An unpartitioned window is safe: the calendar has one row per date regardless of universe size.
    date_window = Window.orderBy("date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    calendar = (
        prices.select("date")
        .distinct()
        .withColumns(
            {
                "day": row_number().over(date_window),
                "day_before": lag("date").over(date_window),
                "day_after": lead("date").over(date_window),
                "final_day": count("*").over(full_window),
                "final_date": F.max("date").over(full_window),
            }
        )
    )
    # Each row spans its own date up to the day before the next row. A non-null price starts a new ``stretch`` group.
    intervals = (
        prices.select("security_id", "date", isnotnull("adj_close").alias("priced"))
        .withColumn("stretch", count_if("priced").over(expanding_window()))
        .join(broadcast(calendar), "date")
        .withColumns(
            {
                "covered": coalesce(
                    lead("day").over(security_window()), col("final_day") + 1
                )
                - col("day"),
                "covered_to": coalesce(
                    lead("day_before").over(security_window()), "final_date"
                ),
            }
        )
    )
    return (
        intervals.filter("NOT priced OR covered > 1")
        .groupBy("security_id", "stretch")
        .agg(
            expr("min(if(priced, day_after, date))").alias("gap_start"),
            F.max("covered_to").alias("gap_end"),
            (F.sum("covered") - count_if("priced")).alias("missing_days"),
            expr("count_if(NOT priced)").alias("null_rows"),
            expr("bool_or(covered_to = final_date)").alias("is_open"),
        )
        .drop("stretch")
    )


def find_frozen_prices(prices: DataFrame, min_days: int) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive identical prices, ignoring nulls.

    Most runs have length one, so grouping by run would keep aggregation state for nearly every row.
    Instead, run length is computed as the distance from a run's last row to the end of the previous run.
    """
    run_ends = (
        prices.filter("adj_close IS NOT NULL")
        .withColumns(
            {
                "position": row_number().over(security_window()).cast("long"),
                "priced_since": F.min("date").over(expanding_window()),
                "next_date": lead("date").over(security_window()),
                "next_price": lead("adj_close").over(security_window()),
            }
        )
        .filter("adj_close IS DISTINCT FROM next_price")
    )
    return run_ends.select(
        "security_id",
        coalesce(lag("next_date").over(security_window()), "priced_since").alias(
            "first_date"
        ),
        col("date").alias("last_date"),
        (col("position") - lag("position", default=0).over(security_window())).alias(
            "days"
        ),
        col("adj_close").alias("price"),
        isnull("next_date").alias("is_open"),
    ).filter(col("days") >= min_days)


def price_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each security's price history, which make row-based windows span extra trading days."""
    return find_price_gaps(MarketData(spark, data_dir).prices)


def frozen_price_report(
    spark: SparkSession, data_dir: str, min_days: int = 5
) -> DataFrame:
    """Report stale prices, which understate volatility and so inflate inverse-volatility weights."""
    return find_frozen_prices(MarketData(spark, data_dir).prices, min_days)
