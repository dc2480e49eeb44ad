"""Adjust for splits in stored prices that are too old for any feed to restate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, product, sqrt, when

from factorsieve.factors.returns import with_daily_return
from factorsieve.factors.windows import security_window
from factorsieve.sources.market import MarketData

# Common split ratios, in new shares per old share. Reverse splits are their reciprocals.
SPLIT_RATIOS = (1.5, 2.0, 3.0, 4.0, 5.0, 7.0, 10.0, 20.0)
PERSISTENCE_DAYS = 5
# Maximum absolute return on the split date, after adjusting for the split.
_SPLIT_MATCH_TOLERANCE = 0.08


def infer_split_ratio(
    price_ratio: Column, sizes: Sequence[float] = SPLIT_RATIOS
) -> Column:
    """Return the first split or reverse-split ratio that explains ``price_ratio``, or null if none does."""
    ratios = [float(ratio) for size in sizes for ratio in (size, 1 / size)]
    return coalesce(
        *[
            when(F.abs(price_ratio * ratio - 1) <= _SPLIT_MATCH_TOLERANCE, ratio)
            for ratio in ratios
        ]
    )


def adjust_for_splits(
    prices: DataFrame,
    sizes: Sequence[float] = SPLIT_RATIOS,
    lasting_days: int = PERSISTENCE_DAYS,
) -> DataFrame:
    """Restate every positive price on the current share basis as ``adjusted_close``.

    ``split_ratio`` marks a day whose move is explained by a split, and all earlier prices are divided
    by it. Both price levels must persist: none of the ``lasting_days`` prices on either side may be closer to
    the other level, which rules out a brief dip and recovery. Prices alone cannot distinguish a split from
    a sustained drop of the same size, so the result is for review and the store is not modified.
    """
    price_ratio = col("daily_return") + 1
    midpoint = col("adj_close") / sqrt(price_ratio)
    pre_window = security_window().rowsBetween(-lasting_days, -1)
    post_window = security_window().rowsBetween(0, lasting_days)
    is_sustained_drop, is_sustained_rise = (
        (F.min("adj_close").over(high_window) > midpoint)
        & (F.max("adj_close").over(low_window) < midpoint)
        for high_window, low_window in (
            (pre_window, post_window),
            (post_window, pre_window),
        )
    )
    split_ratio = when(
        is_sustained_drop | is_sustained_rise, infer_split_ratio(price_ratio, sizes)
    )
    future_window = (
        Window.partitionBy("security_id")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustment_factor = coalesce(product("split_ratio").over(future_window), lit(1.0))
    return (
        with_daily_return(prices.filter("adj_close > 0"))
        .select("security_id", "date", "adj_close", split_ratio.alias("split_ratio"))
        .withColumn("adjusted_close", col("adj_close") / adjustment_factor)
    )


def split_adjusted_prices(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[float] = SPLIT_RATIOS,
    lasting_days: int = PERSISTENCE_DAYS,
) -> DataFrame:
    """Detect likely splits in stored prices and return the split-adjusted histories."""
    return adjust_for_splits(MarketData(spark, data_dir).prices, sizes, lasting_days)
