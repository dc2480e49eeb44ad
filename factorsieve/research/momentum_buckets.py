"""Analyse monthly momentum quantile portfolios, where bucket 1 has the highest momentum."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    when,
    zeroifnull,
)

from factorsieve.factors.momentum import compute_monthly_momentum
from factorsieve.factors.windows import security_window
from factorsieve.functions.arithmetic import compound_returns
from factorsieve.operators.ordering import desc, in_top_fraction, ntile, with_rankings
from factorsieve.sources.market import Listings, MarketData


def _with_quintile(momentum: DataFrame) -> DataFrame:
    return with_rankings(
        momentum, quintile=ntile(5, desc("momentum"), "security_id", within=["month"])
    )


def compute_quintile_returns(momentum: DataFrame) -> DataFrame:
    """Compute each quintile's equal-weighted monthly return and cumulative compounded return."""
    members = _with_quintile(
        momentum.select("security_id", "month", "momentum", "monthly_return").dropna()
    )
    return (
        members.groupBy("month", "quintile")
        .agg(count("*").alias("members"), avg("monthly_return").alias("mean_return"))
        .withColumn(
            "cumulative_return",
            compound_returns(
                "mean_return", Window.partitionBy("quintile").orderBy("month")
            ),
        )
    )


def compute_quintile_turnover(momentum: DataFrame) -> DataFrame:
    """Count the securities that stayed in, entered and exited each quintile since the previous calendar month."""
    members = _with_quintile(
        momentum.select("security_id", "month", "momentum").dropna()
    )
    prev_month = add_months("month", -1)
    member_window = security_window("month")
    quintile_window = Window.partitionBy("quintile").orderBy("month")
    stayed = (lag("month").over(member_window) == prev_month) & (
        lag("quintile").over(member_window) == col("quintile")
    )
    prev_member_count = when(
        lag("month").over(quintile_window) == prev_month,
        lag("members").over(quintile_window),
    )
    return (
        members.withColumn("stayed", stayed)
        .groupBy("month", "quintile")
        .agg(count("*").alias("members"), count_if("stayed").alias("stayed"))
        .withColumn("entered", expr("members - stayed"))
        .withColumn("exited", zeroifnull(prev_member_count) - col("stayed"))
        .withColumn("turnover", expr("entered / members"))
    )


def compute_decile_sector_mix(momentum: DataFrame, listings: Listings) -> DataFrame:
    """Compute each sector's share of each decile and its ``tilt``, the excess over its monthly universe share."""
    labelled = (
        listings.label(momentum)
        .select("month", "momentum", "ticker", "sector_name")
        .dropna()
    )

    def sum_members_by(*partition_cols: str) -> Column:
        return F.sum("members").over(Window.partitionBy("month", *partition_cols))

    return (
        with_rankings(
            labelled, decile=ntile(10, desc("momentum"), "ticker", within=["month"])
        )
        .groupBy("month", "decile", "sector_name")
        .agg(count("*").alias("members"))
        .withColumn("month_size", sum_members_by())
        .withColumn("decile_share", col("members") / sum_members_by("decile"))
        .withColumn(
            "tilt",
            col("decile_share") - sum_members_by("sector_name") / col("month_size"),
        )
        .drop("month_size")
    )


def decompose_active_return(momentum: DataFrame, listings: Listings) -> DataFrame:
    """Compute Brinson-Fachler attribution for the top momentum quintile against the universe, both equal-weighted.

    Each month's ``allocation`` and ``selection`` sum to the portfolio return minus the benchmark return.
    """
    benchmark = (
        listings.label(momentum)
        .select("security_id", "month", "sector_name", "momentum", "monthly_return")
        .dropna()
    )
    sector_stats = (
        with_rankings(
            benchmark,
            held=in_top_fraction(5, desc("momentum"), "security_id", within=["month"]),
        )
        .groupBy("month", "sector_name")
        .agg(
            count("*").alias("members"),
            count_if("held").alias("holdings"),
            avg("monthly_return").alias("sector_return"),
            avg(when(col("held"), col("monthly_return"))).alias("held_return"),
        )
    )
    month_window = Window.partitionBy("month")
    portfolio_weight = col("portfolio_weight")
    benchmark_weight = col("benchmark_weight")
    sector_return = col("sector_return")
    return sector_stats.withColumns(
        {
            "portfolio_weight": col("holdings") / F.sum("holdings").over(month_window),
            "benchmark_weight": col("members") / F.sum("members").over(month_window),
        }
    ).select(
        "month",
        "sector_name",
        portfolio_weight,
        benchmark_weight,
        (
            (portfolio_weight - benchmark_weight)
            * (
                sector_return
                - F.sum(benchmark_weight * sector_return).over(month_window)
            )
        ).alias("allocation"),
        zeroifnull(portfolio_weight * (col("held_return") - sector_return)).alias(
            "selection"
        ),
    )


def momentum_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest momentum, reporting the monthly and cumulative return of each quintile."""
    return compute_quintile_returns(
        compute_monthly_momentum(MarketData(spark, data_dir).prices)
    )


def momentum_quintile_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month entries, exits and turnover for each momentum quintile."""
    return compute_quintile_turnover(
        compute_monthly_momentum(MarketData(spark, data_dir).prices)
    )


def momentum_decile_sector_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sector concentration of each momentum decile by month."""
    data = MarketData(spark, data_dir)
    return compute_decile_sector_mix(
        compute_monthly_momentum(data.prices), data.listings
    )


def allocation_selection_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a momentum portfolio's monthly active return into sector allocation and stock selection."""
    data = MarketData(spark, data_dir)
    return decompose_active_return(compute_monthly_momentum(data.prices), data.listings)
