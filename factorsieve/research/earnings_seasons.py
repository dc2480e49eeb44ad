"""Earnings season analysis: beat rates, surprise statistics and post-earnings drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    map_from_arrays,
    stddev_samp,
    struct,
)

from factorsieve.factors.surprise import compute_earnings_surprises
from factorsieve.factors.windows import security_window
from factorsieve.functions.arithmetic import relative_change
from factorsieve.functions.dates import publication_date, quarter_start
from factorsieve.functions.labels import classify_surprise
from factorsieve.operators.ordering import compute_medians
from factorsieve.operators.trimming import compute_trimmed_moments
from factorsieve.sources.market import Listings, MarketData

DRIFT_HORIZONS = (5, 20, 60)
# Drift is measured only if the security trades within this many days of the report's publication.
_ENTRY_DAYS = 7
_ALL_LABEL = "(all)"


def _get_season_reports(estimates: DataFrame) -> DataFrame:
    return compute_earnings_surprises(estimates).withColumns(
        {
            "season": quarter_start("fiscal_quarter"),
            "surprise_pct": col("relative_surprise") * 100,
        }
    )


def summarise_seasons(estimates: DataFrame, listings: Listings) -> DataFrame:
    """Aggregate beats, misses and exact median surprise per season at sector-tier, sector, tier and total level."""
    sector = col("sector_name")
    tier = coalesce("market_cap_tier", lit("(none)"))
    all_label = lit(_ALL_LABEL)
    levels = {
        "sector_tier": (sector, tier),
        "sector": (sector, all_label),
        "tier": (all_label, tier),
        "total": (all_label, all_label),
    }
    grouping_sets = [
        struct(
            lit(level).alias("level"),
            sector_col.alias("sector_name"),
            tier_col.alias("market_cap_tier"),
        )
        for level, (sector_col, tier_col) in levels.items()
    ]
    group_keys = ["season", "level", "sector_name", "market_cap_tier"]
    exploded = (
        _get_season_reports(estimates)
        .transform(listings.label)
        .select("season", inline(array(*grouping_sets)), "surprise", "surprise_pct")
    )
    counts = exploded.groupBy(group_keys).agg(
        count("*").alias("reports"),
        count_if(col("surprise") > 0).alias("beats"),
        count_if(col("surprise") < 0).alias("misses"),
    )
    return (
        counts.withColumn("beat_rate", expr("beats / reports"))
        .join(
            compute_medians(exploded, "surprise_pct", within=group_keys),
            group_keys,
            "left",
        )
        .withColumnRenamed("median", "median_surprise_pct")
    )


def compute_drift_by_outcome(
    estimates: DataFrame, prices: DataFrame, horizons: Sequence[int] = DRIFT_HORIZONS
) -> DataFrame:
    """Aggregate post-earnings returns by surprise outcome and horizon.

    Returns start on the first trading day on or after publication. Horizons count rows with a positive price.
    """
    events = (
        compute_earnings_surprises(estimates)
        .filter("exact_share IS NOT NULL")
        .select(
            "security_id",
            publication_date().alias("public"),
            classify_surprise(col("exact_share") * 100).alias("outcome"),
        )
    )
    date_window = security_window()
    trading_days = prices.filter("adj_close > 0").select(
        "security_id",
        "date",
        "adj_close",
        greatest(
            date_add(lag("date").over(date_window), 1), date_sub("date", _ENTRY_DAYS)
        ).alias("entry_for"),
        array(
            *[lead("adj_close", horizon).over(date_window) for horizon in horizons]
        ).alias("exits"),
    )
    drift = col("drift")
    return (
        trading_days.join(events, "security_id")
        .filter("public BETWEEN entry_for AND date")
        .select(
            "outcome",
            "adj_close",
            explode(map_from_arrays(lit(list(horizons)), "exits")),
        )
        .select(
            "outcome",
            col("key").alias("horizon"),
            relative_change("value", "adj_close").alias("drift"),
        )
        .dropna()
        .groupBy("outcome", "horizon")
        .agg(
            count("*").alias("events"),
            avg(drift).alias("mean_return"),
            stddev_samp(drift).alias("stddev_return"),
            avg((drift > 0).cast("int")).alias("positive_share"),
        )
    )


def earnings_season_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report beat rates and median surprise for each earnings season, by sector and size tier, with subtotals."""
    data = MarketData(spark, data_dir)
    return summarise_seasons(data.estimates, data.listings)


def post_earnings_drift(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = DRIFT_HORIZONS
) -> DataFrame:
    """Measure price drift after beats and misses, by default over 5, 20 and 60 trading days."""
    data = MarketData(spark, data_dir)
    return compute_drift_by_outcome(data.estimates, data.prices, horizons)


def trimmed_surprise_statistics(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Compute surprise statistics per season, iteratively trimming outliers caused by near-zero estimates."""
    surprises = _get_season_reports(MarketData(spark, data_dir).estimates)
    trimmed = compute_trimmed_moments(surprises, "season", "surprise_pct", deviations)
    return trimmed.toDF("season", "reports", "kept", "rounds", "mean_pct", "stddev_pct")
