"""Sigma clipping: the mean and standard deviation of each group after iteratively removing outliers."""

from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, stddev_samp

from factorsieve.folders import materialise
from factorsieve.session import create_local_df


@dataclass
class _TrimState:
    """Sigma clipping state for one group. Values from ``low`` to ``high`` are retained."""

    total: int
    remaining: Row | None = None
    passes: int = 0
    low: float = -inf
    high: float = inf

    def tighten(self, stats: Row, num_stddevs: float) -> bool:
        """Update the bounds from the retained values' statistics and return whether another pass is needed."""
        self.remaining = stats
        if stats.least == stats.greatest:
            return False
        low = stats.mean - num_stddevs * stats.stddev
        high = stats.mean + num_stddevs * stats.stddev
        if low <= stats.least and stats.greatest <= high:
            return False
        self.low, self.high, self.passes = (
            max(self.low, low),
            min(self.high, high),
            self.passes + 1,
        )
        return True


def compute_trimmed_moments(
    df: DataFrame, period_col: str, value_col: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Remove values more than ``num_stddevs`` standard deviations from their period's mean until convergence.

    Returns the period with ``total``, ``kept``, ``passes`` (those that removed values), ``mean``
    and ``stddev``. Only the tails are trimmed, so each pass is one aggregation between two bounds
    per period. ``period_col`` is a date column, which limits the number of rows collected to the driver.
    """
    if num_stddevs < 1:
        raise ValueError("less than one deviation could remove every value")
    spark = df.sparkSession
    values_df = materialise(
        df.select(
            col(period_col).alias("period"), col(value_col).alias("value")
        ).dropna()
    )
    agg_exprs = [
        count("*").alias("kept"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("stddev"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    ]

    states: dict = {}
    active_df = values_df
    while True:
        unconverged = []
        for stats in active_df.groupBy("period").agg(*agg_exprs).collect():
            state = states.setdefault(stats.period, _TrimState(total=stats.kept))
            if state.tighten(stats, num_stddevs):
                unconverged.append((stats.period, state.low, state.high))
        if not unconverged:
            break
        bounds_df = create_local_df(
            spark, unconverged, "period date, low double, high double"
        )
        active_df = values_df.join(broadcast(bounds_df), "period").filter(
            "value BETWEEN low AND high"
        )

    return create_local_df(
        spark,
        [
            (
                period,
                s.total,
                s.remaining.kept,
                s.passes,
                s.remaining.mean,
                s.remaining.stddev,
            )
            for period, s in states.items()
        ],
        f"{period_col} date, total bigint, kept bigint, passes int, mean double, stddev double",
    )
