"""Sector attribution against the universe, using returns from each month's first price to its last.

Returns are aggregated by sector first, so the window functions process one row per sector and month.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    desc_nulls_first,
    min_by,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from factorsieve.conventions import AS_OF
from factorsieve.factors.returns import compute_intramonth_returns
from factorsieve.functions.arithmetic import compound_returns, to_percent
from factorsieve.functions.dates import subtract_months
from factorsieve.sources.market import Listings, MarketData


def compute_intramonth_sector_returns(
    prices: DataFrame, listings: Listings
) -> DataFrame:
    """Compute the equal-weighted monthly ``sector_return`` as a decimal, so it is independent of row order."""
    return (
        compute_intramonth_returns(prices)
        .transform(listings.label)
        .groupBy("sector_name", "month")
        .agg(avg(try_divide("last_price", "first_price") - 1).alias("sector_return"))
    )


def compute_sector_attribution(
    sector_returns: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Compute sector, universe, active and trailing returns for the current month and the ``months`` before it.

    The universe return is the mean across sectors, not securities. The trailing return compounds up to
    twelve rows, including months before the reporting period, and is null if any of them is below -100%.
    """
    sector_return = col("sector_return")
    universe_return = col("universe_return")
    trailing_window = (
        Window.partitionBy("sector_name").orderBy("month").rowsBetween(-11, 0)
    )
    trailing_return = when(
        F.min(sector_return).over(trailing_window) >= -1,
        compound_returns(sector_return, trailing_window),
    )
    return (
        sector_returns.withColumns(
            {
                "universe_return": avg(sector_return).over(Window.partitionBy("month")),
                "year_return": trailing_return,
            }
        )
        .filter(col("month") >= subtract_months(as_of, months).replace(day=1))
        .select(
            "sector_name",
            "month",
            to_percent(sector_return, 3).alias("sector_return_pct"),
            to_percent(universe_return, 3).alias("universe_return_pct"),
            to_percent(sector_return - universe_return, 3).alias("active_return_pct"),
            # Round to ten decimals first, so floating-point noise cannot round an exact half the wrong way.
            F.round(F.round(col("year_return") * 100, 10), 2).alias(
                "trailing_12m_cum_return_pct"
            ),
        )
        .orderBy(desc("month"), desc_nulls_first("active_return_pct"), "sector_name")
    )


def measure_dispersion(sector_returns: DataFrame) -> DataFrame:
    """Compute each month's sector return dispersion, best and worst sectors, and the best sector's streak length."""
    sector_return = col("sector_return")
    monthly_stats = (
        sector_returns.filter(sector_return.isNotNull())
        .groupBy("month")
        .agg(
            count("*").alias("sector_count"),
            (stddev_samp(sector_return) * 100).alias("dispersion_pct"),
            ((F.max(sector_return) - F.min(sector_return)).cast("double") * 100).alias(
                "spread_pct"
            ),
            min_by("sector_name", struct(-sector_return, "sector_name")).alias(
                "best_sector"
            ),
            min_by("sector_name", struct(sector_return, "sector_name")).alias(
                "worst_sector"
            ),
        )
    )
    # Gaps and islands: the difference between the two row numbers is constant within a streak.
    # The unpartitioned window processes only one row per calendar month.
    streak_id = row_number().over(Window.orderBy("month")) - row_number().over(
        Window.partitionBy("best_sector").orderBy("month")
    )
    streak_length = count("*").over(
        Window.partitionBy("best_sector", "lead").orderBy("month")
    )
    return (
        monthly_stats.withColumn("lead", streak_id)
        .withColumn("lead_months", streak_length)
        .drop("lead")
        .orderBy("month")
    )


def sector_attribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, months: int = 12
) -> DataFrame:
    """Report monthly sector returns against the universe, with active and trailing twelve-month returns."""
    data = MarketData(spark, data_dir)
    return compute_sector_attribution(
        compute_intramonth_sector_returns(data.prices, data.listings), as_of, months
    )


def sector_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sector return dispersion, the leading sector and its streak length."""
    data = MarketData(spark, data_dir)
    return measure_dispersion(
        compute_intramonth_sector_returns(data.prices, data.listings)
    )
