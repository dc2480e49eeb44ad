"""Market beta and drawdown. Both use only rows with a positive price."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    lead,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from factorsieve.factors.returns import compute_valid_daily_returns
from factorsieve.factors.windows import (
    security_window,
    expanding_window,
    with_trailing_partial_aggregates,
)
from factorsieve.functions.arithmetic import relative_change
from factorsieve.sources.market import MarketData


def trailing_betas(prices: DataFrame, days: int = 60, min_days: int = 20) -> DataFrame:
    """Compute rolling beta by regressing each security's last ``days`` returns on equal-weighted market returns."""
    returns_df = compute_valid_daily_returns(prices).select(
        "security_id", "date", "daily_return"
    )
    # This has one row per date regardless of universe size. Broadcasting it keeps the returns partitioned
    # and sorted by security, so the second window needs no shuffle.
    market_df = broadcast(
        returns_df.groupBy("date").agg(avg("daily_return").alias("market_return"))
    )

    x = col("market_return")
    y = col("daily_return")
    moments = {
        "n": count("*"),
        "x": avg(x),
        "y": avg(y),
        "xx": var_pop(x),
        "xy": covar_pop(x, y),
    }
    partials_df, chunks = with_trailing_partial_aggregates(
        returns_df.join(market_df, "date"), days, **moments, low=F.min(x), high=F.max(x)
    )

    def weighted_sum(term: Callable[[Column], Column]) -> Column:
        return sum(zeroifnull(chunk["n"] * term(chunk)) for chunk in chunks)

    # Centre terms within each chunk and then across chunks to avoid precision loss when returns are nearly equal.
    observations = col("observations")
    mean_x = col("mean_x")
    mean_y = col("mean_y")
    sum_squares = weighted_sum(
        lambda chunk: chunk["xx"] + (chunk["x"] - mean_x) * (chunk["x"] - mean_x)
    )
    sum_cross_products = weighted_sum(
        lambda chunk: chunk["xy"] + (chunk["x"] - mean_x) * (chunk["y"] - mean_y)
    )
    has_variance = array_min(array(*[chunk["low"] for chunk in chunks])) < array_max(
        array(*[chunk["high"] for chunk in chunks])
    )
    beta = when(
        (observations >= min_days) & has_variance,
        try_divide(sum_cross_products, sum_squares),
    )
    return (
        partials_df.withColumn("observations", weighted_sum(lambda chunk: lit(1)))
        .withColumn("mean_x", weighted_sum(lambda chunk: chunk["x"]) / observations)
        .withColumn("mean_y", weighted_sum(lambda chunk: chunk["y"]) / observations)
        .select("security_id", "date", "observations", beta.alias("beta"))
    )


def deepest_drawdowns(prices: DataFrame) -> DataFrame:
    """Return each security's maximum drawdown from its running peak, breaking ties by earliest date.

    Each day at or above the previous peak starts a new drawdown episode, so an episode's recovery date
    is the start date of the next episode.
    """
    at_peak = col("adj_close") == col("peak")
    episodes_df = (
        prices.filter("adj_close > 0")
        .withColumn("peak", F.max("adj_close").over(expanding_window()))
        .withColumn(
            "peak_date", F.max(when(at_peak, col("date"))).over(expanding_window())
        )
        .groupBy("security_id", "peak_date")
        .agg(
            F.min(
                struct(relative_change("adj_close", "peak").alias("depth"), "date")
            ).alias("trough")
        )
        .withColumn(
            "recovery_date", lead("peak_date").over(security_window("peak_date"))
        )
    )
    episode = struct(
        "trough.depth",
        col("trough.date").alias("trough_date"),
        "peak_date",
        "recovery_date",
    )
    depth = col("worst.depth")
    date_cols = [
        when(depth < 0, col(f"worst.{name}")).alias(name)
        for name in ("peak_date", "trough_date", "recovery_date")
    ]
    max_drawdown_df = episodes_df.groupBy("security_id").agg(
        F.min(episode).alias("worst")
    )
    return max_drawdown_df.select(
        "security_id", depth.alias("max_drawdown"), *date_cols
    )


def rolling_market_beta(
    spark: SparkSession, data_dir: str, days: int = 60, min_days: int = 20
) -> DataFrame:
    """Compute each security's rolling beta against the equal-weighted universe (60 days by default)."""
    return trailing_betas(MarketData(spark, data_dir).prices, days, min_days)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's maximum drawdown, with its peak, trough and recovery dates."""
    return deepest_drawdowns(MarketData(spark, data_dir).prices)
