"""Earnings surprises: actual versus estimated EPS."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, signum, tanh, try_divide

from factorsieve.factors.windows import trailing_window
from factorsieve.functions.arithmetic import TICKS_PER_UNIT, ratio, to_ticks
from factorsieve.sources.market import MarketData

TRAILING_QUARTERS = 4
# The relative surprise beyond which ``normalised_surprise`` saturates.
_SURPRISE_SCALE = 0.1


def compute_earnings_surprises(estimates: DataFrame) -> DataFrame:
    """Compute EPS surprises for quarters that have both an estimate and an actual.

    ``surprise`` is actual minus estimate. ``exact_share`` is the surprise divided by the absolute
    estimate, kept as a decimal for labelling and rounding. ``relative_surprise`` is the same ratio as
    a double. Both ratios are null when the estimate is zero.
    """
    surprise = col("eps_actual") - col("eps_estimate")
    abs_estimate = F.abs("eps_estimate")
    return estimates.filter(
        "eps_estimate IS NOT NULL AND eps_actual IS NOT NULL"
    ).withColumns(
        {
            "surprise": surprise,
            "exact_share": try_divide(surprise, abs_estimate),
            "relative_surprise": ratio(surprise, abs_estimate),
        }
    )


def normalised_surprise() -> Column:
    """Scale the relative surprise to [-1, 1] with tanh, so that a near-zero estimate cannot dominate a model."""
    surprise = col("eps_actual") - col("eps_estimate")
    return coalesce(
        tanh(ratio(surprise, F.abs("eps_estimate")) / _SURPRISE_SCALE), signum(surprise)
    )


def compute_trailing_surprises(
    estimates: DataFrame, quarters: int = TRAILING_QUARTERS
) -> DataFrame:
    """Compute earnings surprises and their rolling mean over the last ``quarters`` reported quarters.

    Unreported quarters do not count towards the window. ``mean_surprise`` is unrounded, and
    ``trailing_surprise`` is rounded to four decimals using exact decimal arithmetic.
    """
    window = trailing_window(quarters, "fiscal_quarter")
    return compute_earnings_surprises(estimates).withColumns(
        {
            "mean_surprise": avg(to_ticks("surprise")).over(window) / TICKS_PER_UNIT,
            "trailing_surprise": F.round(avg("surprise").over(window), 4).cast(
                "double"
            ),
        }
    )


def surprise_factor(
    spark: SparkSession, data_dir: str, quarters: int = TRAILING_QUARTERS
) -> DataFrame:
    """Compute the unrounded signed, relative and trailing mean EPS surprise for each reported quarter."""
    surprises_df = compute_trailing_surprises(
        MarketData(spark, data_dir).estimates, quarters
    )
    return surprises_df.select(
        "security_id",
        "fiscal_quarter",
        "surprise",
        "relative_surprise",
        "mean_surprise",
    )
