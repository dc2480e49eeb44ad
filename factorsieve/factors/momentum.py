"""Price momentum: the return over the past year, excluding the latest month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, when

from factorsieve.factors.returns import get_month_end_prices
from factorsieve.factors.windows import security_window
from factorsieve.functions.arithmetic import relative_change, percent_change
from factorsieve.functions.dates import month_start
from factorsieve.operators.ordering import desc, rank, with_rankings
from factorsieve.sources.market import MarketData

SKIP_MONTHS = 1
LOOKBACK_MONTHS = 12


def compute_monthly_momentum(
    prices: DataFrame, skip: int = SKIP_MONTHS, lookback: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Compute momentum for each security and month that has price data.

    ``momentum`` is the return between the month-end prices lagged by ``lookback`` and ``skip`` rows,
    so a missing month extends the lookback. ``momentum_pct`` is the percentage rounded to two decimals.
    ``monthly_return`` is the return from ``previous_price`` to ``month_end_price``.
    """
    lag_offsets = {"previous_price": 1, "_recent": skip, "_base": lookback}
    month_window = security_window("month")
    return (
        get_month_end_prices(prices)
        .withColumns(
            {
                name: lag("month_end_price", offset).over(month_window)
                for name, offset in lag_offsets.items()
            }
        )
        .withColumns(
            {
                "momentum": relative_change("_recent", "_base"),
                "momentum_pct": percent_change("_recent", "_base", 2),
                "monthly_return": relative_change("month_end_price", "previous_price"),
            }
        )
        .drop("_recent", "_base")
    )


def compute_current_momentum(
    prices: DataFrame, skip: int = SKIP_MONTHS, lookback: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Compute momentum for the latest month in ``prices``, excluding securities with no rows in that month."""
    latest_month = prices.agg(month_start(F.max("date"))).scalar()
    return compute_monthly_momentum(prices, skip, lookback).filter(
        col("month") == latest_month
    )


def rank_momentum_by_month(prices: DataFrame) -> DataFrame:
    """Rank securities by momentum within each month. Null momentum gets a null rank."""
    momentum_df = compute_monthly_momentum(prices).select(
        "security_id",
        "month",
        "month_end_price",
        "momentum",
        isnotnull("momentum").alias("known"),
    )
    ranked_df = with_rankings(
        momentum_df, momentum_rank=rank(desc("momentum"), within=["month", "known"])
    )
    return ranked_df.withColumn(
        "momentum_rank", when(col("known"), col("momentum_rank"))
    ).drop("known")


def momentum_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 12-1 month momentum and its cross-sectional rank for every security and month."""
    return rank_momentum_by_month(MarketData(spark, data_dir).prices)
