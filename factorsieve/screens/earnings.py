"""Earnings-surprise screens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, max_by, struct, when

from factorsieve.factors.surprise import (
    TRAILING_QUARTERS,
    compute_earnings_surprises,
    compute_trailing_surprises,
)
from factorsieve.factors.valuation import get_latest_quarter
from factorsieve.factors.windows import expanding_window
from factorsieve.functions.arithmetic import to_percent
from factorsieve.functions.labels import LARGE_SURPRISE_PCT, classify_surprise
from factorsieve.sources.market import Listings, MarketData


def label_surprises(
    estimates: DataFrame,
    listings: Listings,
    quarters: int = TRAILING_QUARTERS,
    large_pct: float = LARGE_SURPRISE_PCT,
) -> DataFrame:
    """Classify each reported quarter into one of five outcomes, newest and largest absolute surprise first.

    Classification uses the rounded percentage. A zero estimate gives a null percentage, labelled 'large miss'.
    """
    surprise_pct = to_percent(col("exact_share"), 2)
    return (
        compute_trailing_surprises(estimates, quarters)
        .transform(listings.label)
        .select(
            "ticker",
            "company_name",
            "sector_name",
            "fiscal_quarter",
            col("eps_estimate").cast("double"),
            col("eps_actual").cast("double"),
            col("surprise").cast("double").alias("surprise_abs"),
            surprise_pct.alias("surprise_pct"),
            col("trailing_surprise").alias("trailing_4q_avg_surprise"),
        )
        .withColumn(
            "outcome",
            classify_surprise(col("surprise_pct"), large_pct, exact_hit="in-line"),
        )
        .orderBy(
            desc("fiscal_quarter"), F.abs("surprise_pct").desc_nulls_first(), "ticker"
        )
    )


def label_latest_surprises(estimates: DataFrame, listings: Listings) -> DataFrame:
    """Classify each security's latest report into one of four outcomes, lowest surprise first.

    Classification uses the unrounded surprise. Securities whose latest estimate is zero are excluded.
    """
    surprise_ratio = col("exact_share")
    return (
        get_latest_quarter(
            compute_earnings_surprises(estimates).select(
                "security_id", "fiscal_quarter", "exact_share"
            )
        )
        .filter(surprise_ratio.isNotNull())
        .transform(listings.label)
        .select(
            "ticker",
            "sector_name",
            "fiscal_quarter",
            to_percent(surprise_ratio, 1).alias("surprise_pct"),
            classify_surprise(surprise_ratio * 100).alias("outcome"),
        )
        .orderBy("surprise_pct", "ticker")
    )


def compute_beat_streaks(estimates: DataFrame) -> DataFrame:
    """Compute each security's longest and current beat streak. Unreported quarters neither break nor extend one."""
    is_beat = col("surprise") > 0
    beat_quarter = when(is_beat, col("fiscal_quarter"))
    # Gaps and islands: each non-beat starts a new group that includes the consecutive beats after it.
    streaks = (
        compute_earnings_surprises(estimates)
        .withColumn("run", count_if(~is_beat).over(expanding_window("fiscal_quarter")))
        .groupBy("security_id", "run")
        .agg(
            count("*").alias("reports"),
            count(beat_quarter).alias("length"),
            F.min(beat_quarter).alias("start"),
            F.max(beat_quarter).alias("end"),
        )
    )
    longest_streak = F.max(struct("length", "start", "end"))
    return streaks.groupBy("security_id").agg(
        F.sum("reports").alias("quarters"),
        F.sum("length").alias("beats"),
        longest_streak["length"].alias("longest_streak"),
        longest_streak["start"].alias("streak_start"),
        longest_streak["end"].alias("streak_end"),
        max_by("length", "run").alias("current_streak"),
    )


def earnings_surprise(
    spark: SparkSession,
    data_dir: str,
    quarters: int = TRAILING_QUARTERS,
    large_pct: float = LARGE_SURPRISE_PCT,
) -> DataFrame:
    """Report each quarter's earnings surprise, with its trailing four-quarter mean and a beat or miss label."""
    data = MarketData(spark, data_dir)
    return label_surprises(data.estimates, data.listings, quarters, large_pct)


def latest_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each security's most recent earnings surprise, with a beat or miss label."""
    data = MarketData(spark, data_dir)
    return label_latest_surprises(data.estimates, data.listings)


def earnings_beat_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each security's longest and current streak of earnings beats."""
    data = MarketData(spark, data_dir)
    tickers = data.securities.select("security_id", "ticker")
    return tickers.join(compute_beat_streaks(data.estimates), "security_id").drop(
        "security_id"
    )
