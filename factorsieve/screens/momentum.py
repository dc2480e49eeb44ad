"""Momentum screens."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from factorsieve.conventions import AS_OF
from factorsieve.factors.momentum import (
    LOOKBACK_MONTHS,
    SKIP_MONTHS,
    compute_current_momentum,
)
from factorsieve.functions.arithmetic import relative_change, percent_change
from factorsieve.functions.dates import subtract_months
from factorsieve.operators.ordering import desc, rank, with_rankings
from factorsieve.sources.market import Listings, MarketData


def rank_on_momentum(momentum: DataFrame, listings: Listings) -> DataFrame:
    """Rank securities that have a sector by unrounded ``momentum``, descending with nulls first."""
    labelled = listings.label(momentum).select(
        "ticker", "company_name", "sector_name", "momentum", "momentum_pct"
    )
    return with_rankings(
        labelled,
        universe_rank=rank(desc("momentum")),
        sector_rank=rank(desc("momentum"), within=["sector_name"]),
    )


def compute_peak_to_peak_momentum(prices: DataFrame, as_of: date) -> DataFrame:
    """Compute the change from the highest price 12 to 11 months ago to the highest in the last month."""
    price_date = col("date")
    in_base_period = price_date.between(
        subtract_months(as_of, 12), subtract_months(as_of, 11)
    )
    in_recent_period = price_date.between(subtract_months(as_of, 1), as_of)
    return (
        prices.filter(in_base_period | in_recent_period)
        .groupBy("security_id")
        .agg(
            F.max(when(in_base_period, col("adj_close"))).alias("base"),
            F.max(when(in_recent_period, col("adj_close"))).alias("recent"),
        )
        .dropna()
        .withColumns(
            {
                "momentum": relative_change("recent", "base"),
                "momentum_pct": percent_change("recent", "base", 2),
            }
        )
    )


def momentum_screen(
    spark: SparkSession,
    data_dir: str,
    skip: int = SKIP_MONTHS,
    lookback: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Rank securities on 12-1 month momentum, within their sector and across the universe.

    Securities with insufficient price history have null momentum and tie for first rank.
    """
    data = MarketData(spark, data_dir)
    return (
        rank_on_momentum(
            compute_current_momentum(data.prices, skip, lookback), data.listings
        )
        .select(
            "ticker",
            "company_name",
            "sector_name",
            "momentum_pct",
            "sector_rank",
            "universe_rank",
        )
        .orderBy("universe_rank", "ticker")
    )


def peak_momentum(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Rank securities on the change between their highest price a year ago and in the last month.

    A zero base price gives null momentum, which ranks first and is then dropped, so ranks may start above 1.
    """
    data = MarketData(spark, data_dir)
    return (
        rank_on_momentum(
            compute_peak_to_peak_momentum(data.prices, as_of), data.listings
        )
        .filter("momentum IS NOT NULL")
        .select("ticker", "sector_name", "momentum_pct", "universe_rank", "sector_rank")
        .orderBy(F.desc("momentum_pct"), "ticker")
    )
