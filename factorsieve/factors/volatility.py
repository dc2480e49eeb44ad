"""Rolling price volatility and exponentially weighted (EWMA) return volatility."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    last,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from factorsieve.conventions import TRADING_DAYS_PER_YEAR
from factorsieve.factors.returns import compute_valid_daily_returns
from factorsieve.factors.windows import security_window, trailing_window
from factorsieve.functions.arithmetic import annualised_pct, to_ticks
from factorsieve.sources.market import MarketData

ROLLING_WINDOW_DAYS = 20
EWMA_DECAY = 0.94

# Small enough to ignore, but large enough that dividing the largest squared return by it won't overflow a double.
_NEGLIGIBLE_WEIGHT = 1e-200


def with_price_volatility(
    prices: DataFrame,
    days: int = ROLLING_WINDOW_DAYS,
    periods: int = TRADING_DAYS_PER_YEAR,
    security: str = "security_id",
) -> DataFrame:
    """Add ``vol_pct``: the annualised coefficient of variation of the last ``days`` prices, rounded to two decimals.

    This uses price levels, not returns. Null prices count towards the window size but are otherwise
    ignored. The result is null if there are fewer than two prices or their mean is zero.
    """
    # Spark recomputes a sliding window frame for every row, and plain sums are much cheaper than stddev_samp.
    # Their cancellation error is proportional to the mean, which the result is divided by.
    window = trailing_window(days, security=security)
    price = col("_price")
    count = col("_count")
    total = col("_total")
    sum_squares = col("_squares")
    variance = try_divide(
        greatest(count * sum_squares - total * total, lit(0.0)), count * (count - 1)
    )
    coeff_of_variation = try_divide(sqrt(variance) * count, total)
    return (
        prices.withColumn("_price", to_ticks("adj_close"))
        .withColumns(
            {
                "_count": F.count(price).over(window),
                "_total": F.sum(price).over(window),
                "_squares": F.sum(price * price).over(window),
            }
        )
        .select(
            *prices.columns,
            F.round(annualised_pct(coeff_of_variation, periods), 2).alias("vol_pct")
        )
    )


def weighted_volatility(prices: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Compute ``ewma_vol_pct`` from the recurrence ``variance = decay * variance + (1 - decay) * return ** 2``.

    Dividing each term by ``decay ** step`` turns the recurrence into a cumulative sum. To avoid overflow
    on long histories, rows are split into blocks that each reset ``step`` and carry over the previous
    block's final variance. Blocks are long enough that contributions from older blocks are negligible.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1")
    block_rows = max(int(math.log(_NEGLIGIBLE_WEIGHT, decay)), 1)
    index = col("index")
    step = index % block_rows
    decay_factor = F.pow(lit(decay), step)
    term = F.pow("daily_return", 2) * when(index == 0, 1.0).otherwise(1 - decay)

    block_window = (
        Window.partitionBy("security_id", "block")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = (
        Window.partitionBy("security_id")
        .orderBy("block", "date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_block_variance = last(
        when(step == block_rows - 1, col("in_block")), ignorenulls=True
    ).over(preceding_window)
    variance = col("in_block") + zeroifnull(prev_block_variance) * decay_factor * decay
    return (
        compute_valid_daily_returns(prices)
        .withColumn("index", row_number().over(security_window()) - 1)
        .withColumn("block", floor(index / block_rows))
        .withColumn(
            "in_block", F.sum(term / decay_factor).over(block_window) * decay_factor
        )
        .select(
            "security_id", "date", annualised_pct(sqrt(variance)).alias("ewma_vol_pct")
        )
    )


def ewma_volatility(
    spark: SparkSession, data_dir: str, decay: float = EWMA_DECAY
) -> DataFrame:
    """Compute EWMA volatility of daily returns, which reacts to shocks faster than a fixed window."""
    return weighted_volatility(MarketData(spark, data_dir).prices, decay)
