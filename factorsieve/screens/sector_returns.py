"""One year of sector returns compounded from daily returns, in long, wide, cumulative and heat map formats."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, count_distinct, when

from factorsieve.conventions import AS_OF
from factorsieve.factors.returns import compound_monthly_returns
from factorsieve.folders import new_scratch_path, materialise
from factorsieve.functions.arithmetic import compound_returns
from factorsieve.functions.dates import subtract_months
from factorsieve.operators.reshape import pivot_wide, unpivot_wide
from factorsieve.sources.market import Listings, MarketData
from factorsieve.sources.table import save

_MONTHS_SHOWN = 13


def compute_compounded_sector_returns(
    prices: DataFrame, listings: Listings, as_of: date
) -> DataFrame:
    """Compute each sector's equal-weighted ``monthly_return_pct`` for months starting in the last 13 months."""
    # Read one extra month so that the first reported day has a previous price.
    recent_prices = prices.filter(
        col("date") >= subtract_months(as_of, _MONTHS_SHOWN + 1)
    )
    return (
        compound_monthly_returns(recent_prices)
        .filter(col("month") >= subtract_months(as_of, _MONTHS_SHOWN))
        .transform(listings.label)
        .groupBy("sector_name", "month")
        .agg((avg("monthly_return") * 100).alias("monthly_return_pct"))
    )


def with_completeness(sector_returns: DataFrame) -> DataFrame:
    """Add a ``complete`` flag that is true when every sector in the input has a row for that month."""
    returns = materialise(sector_returns)
    sector_count = returns.agg(count_distinct("sector_name")).scalar()
    return returns.withColumn(
        "complete", count("*").over(Window.partitionBy("month")) == sector_count
    )


def compute_cumulative_returns(sector_returns: DataFrame) -> DataFrame:
    """Compute each sector's cumulative compounded return, using complete months only."""
    cumulative_window = Window.partitionBy("sector_name").orderBy("month")
    cumulative_return = compound_returns(
        col("monthly_return_pct") / 100, cumulative_window
    )
    return (
        with_completeness(sector_returns)
        .filter("complete")
        .select(
            "month",
            "sector_name",
            (cumulative_return * 100).alias("cumulative_return_pct"),
        )
        .orderBy("month", "sector_name")
    )


def pivot_to_heatmap(sector_returns: DataFrame, as_of: date) -> DataFrame:
    """Pivot to one row per sector and one ``m_YYYY_MM`` column per month up to ``as_of``, null if incomplete."""
    month_starts = [
        subtract_months(as_of.replace(day=1), offset)
        for offset in range(_MONTHS_SHOWN, -1, -1)
    ]
    cell_value = when(col("complete"), bround(F.round("monthly_return_pct", 10), 1))
    month_cols = [
        F.max(when(col("month") == month, cell_value)).alias(f"m_{month:%Y_%m}")
        for month in month_starts
        if month >= subtract_months(as_of, _MONTHS_SHOWN)
    ]
    return (
        with_completeness(sector_returns)
        .groupBy("sector_name")
        .agg(*month_cols)
        .orderBy("sector_name")
    )


def _load_sector_returns(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    data = MarketData(spark, data_dir)
    return compute_compounded_sector_returns(
        data.prices_since(subtract_months(as_of, _MONTHS_SHOWN + 1)),
        data.listings,
        as_of,
    )


def sector_monthly_returns(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report equal-weighted monthly sector returns, compounded from daily returns."""
    return _load_sector_returns(spark, data_dir, as_of).orderBy("sector_name", "month")


def sector_return_matrix(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the month-by-sector matrix for complete months, then read it back and return it in long format."""
    returns = with_completeness(_load_sector_returns(spark, data_dir, as_of))
    matrix = pivot_wide(
        returns, "month", "sector_name", "monthly_return_pct", shown="complete"
    ).orderBy("month")
    saved_matrix = save(
        matrix,
        f"{output_dir or new_scratch_path(spark, 'matrix')}/sector_return_matrix",
    )
    return unpivot_wide(
        saved_matrix, "sector_name", "column_position", "monthly_return_pct"
    )


def sector_cumulative_returns(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each sector's cumulative return over the months that have data for all sectors."""
    return compute_cumulative_returns(_load_sector_returns(spark, data_dir, as_of))


def sector_return_heatmap(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the sector-by-month heat map table, rounded half to even at one decimal."""
    return pivot_to_heatmap(_load_sector_returns(spark, data_dir, as_of), as_of)
