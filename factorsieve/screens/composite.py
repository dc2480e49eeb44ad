"""Screens that combine momentum, value and earnings surprise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, last_day, stddev_samp, when

from factorsieve.factors.momentum import (
    compute_current_momentum,
    compute_monthly_momentum,
)
from factorsieve.factors.surprise import (
    compute_earnings_surprises,
    compute_trailing_surprises,
)
from factorsieve.factors.valuation import (
    filter_quarters_with_eps,
    get_latest_quarter,
    join_latest_published_quarter,
)
from factorsieve.folders import new_scratch_path, materialise
from factorsieve.functions.arithmetic import to_percent, ratio, rounded_ratio
from factorsieve.functions.labels import LARGE_SURPRISE_PCT
from factorsieve.operators.ordering import desc, in_top_fraction, rank, with_rankings
from factorsieve.sources.market import Listings, MarketData
from factorsieve.sources.table import Table

_SCORE_COLUMNS = (
    "pe_ratio",
    "trailing_4q_surprise",
    "momentum_rank",
    "value_rank",
    "earnings_rank",
    "composite_score",
)


def _get_current_factors(
    prices: DataFrame, earnings: DataFrame, surprises: DataFrame
) -> DataFrame:
    """Join securities with non-null current momentum to their latest earnings and surprise records.

    These securities traded in the most recent month, so its month-end price is their latest price.
    """
    factors = compute_current_momentum(prices).filter("momentum IS NOT NULL")
    for quarterly in (earnings, surprises):
        factors = factors.join(
            get_latest_quarter(quarterly).drop("fiscal_quarter"), "security_id"
        )
    return _with_pe_ratio(factors)


def _with_pe_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("pe_ratio", rounded_ratio("month_end_price", "eps", 2))


def _get_surprise_by_quarter(estimates: DataFrame) -> DataFrame:
    return compute_trailing_surprises(estimates).select(
        "security_id",
        "fiscal_quarter",
        col("trailing_surprise").alias("trailing_4q_surprise"),
    )


def with_composite_score(factors: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rank on each of the three factors and add ``composite_score``, the unweighted sum of the ranks."""
    return with_rankings(
        factors,
        momentum_rank=rank(desc("momentum"), within=within),
        value_rank=rank("pe_ratio", within=within),
        earnings_rank=rank(desc("trailing_4q_surprise"), within=within),
    ).withColumn("composite_score", expr("momentum_rank + value_rank + earnings_rank"))


def rank_on_composite(
    prices: DataFrame, fundamentals: DataFrame, estimates: DataFrame, listings: Listings
) -> DataFrame:
    """Rank securities by current composite score, lowest first.

    P/E uses the latest profitable quarter, so a loss-making company falls back to an earlier one. Securities
    without a sector are included in the factor ranks and excluded only from the final ranking.
    """
    factors = _get_current_factors(
        prices,
        filter_quarters_with_eps(fundamentals, positive_only=True),
        _get_surprise_by_quarter(estimates),
    ).select(
        "security_id", "momentum", "momentum_pct", "pe_ratio", "trailing_4q_surprise"
    )
    scored = (
        with_composite_score(factors)
        .transform(listings.label)
        .select(
            "ticker", "company_name", "sector_name", "momentum_pct", *_SCORE_COLUMNS
        )
    )
    return with_rankings(scored, composite_rank=rank("composite_score")).orderBy(
        "composite_rank", "ticker"
    )


def compute_monthly_composite_scores(
    prices: DataFrame, fundamentals: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Compute monthly point-in-time composite scores, using only quarters published by month end."""
    monthly = compute_monthly_momentum(prices).filter("momentum IS NOT NULL")
    for quarterly in (
        filter_quarters_with_eps(fundamentals, positive_only=True),
        _get_surprise_by_quarter(estimates),
    ):
        monthly = join_latest_published_quarter(
            monthly, quarterly, on=last_day("month")
        )
        monthly = monthly.filter("fiscal_quarter IS NOT NULL").drop("fiscal_quarter")
    factors = _with_pe_ratio(monthly).select(
        "month", "security_id", "momentum", "pe_ratio", "trailing_4q_surprise"
    )
    return with_composite_score(factors, within=["month"])


def flag_factor_signals(
    prices: DataFrame,
    fundamentals: DataFrame,
    estimates: DataFrame,
    securities: DataFrame,
) -> DataFrame:
    """Assign a ``signal`` from the latest surprise, momentum (top half or not) and P/E (lowest quintile or not)."""
    factors = (
        _get_current_factors(
            prices,
            filter_quarters_with_eps(fundamentals),
            compute_earnings_surprises(estimates),
        )
        .filter("pe_ratio > 0 AND exact_share IS NOT NULL")
        .join(securities, "security_id")
        .select(
            "ticker",
            "momentum",
            "pe_ratio",
            to_percent(col("exact_share"), 2).alias("surprise_pct"),
        )
    )
    high_momentum = col("strong")
    low_pe = col("cheap")
    surprise_pct = col("surprise_pct")
    signal = (
        when(
            low_pe & ~high_momentum & (surprise_pct <= -LARGE_SURPRISE_PCT),
            "value trap",
        )
        .when((surprise_pct > 0) & high_momentum, "confirmed")
        .when(surprise_pct > 0, "unpriced beat")
        .otherwise("none")
    )
    flagged = with_rankings(
        factors,
        strong=in_top_fraction(2, desc("momentum")),
        cheap=in_top_fraction(5, "pe_ratio"),
    )
    return flagged.withColumn("signal", signal)


def score_within_sectors(
    prices: DataFrame, fundamentals: DataFrame, estimates: DataFrame, listings: Listings
) -> DataFrame:
    """Standardise momentum, earnings yield and mean surprise within each sector and average the z-scores."""
    factor_names = ("momentum", "value", "surprise")
    factors = materialise(
        _get_current_factors(
            prices,
            filter_quarters_with_eps(fundamentals),
            compute_trailing_surprises(estimates),
        )
        .withColumns(
            {"value": ratio("eps", "month_end_price"), "surprise": col("mean_surprise")}
        )
        .filter("value IS NOT NULL")
        .transform(listings.label)
        .select("ticker", "sector_name", *factor_names)
    )
    sector_stats = factors.groupBy("sector_name").agg(
        *[avg(name).alias(f"{name}_mean") for name in factor_names],
        *[
            when(F.min(name) < F.max(name), stddev_samp(name)).alias(f"{name}_spread")
            for name in factor_names
        ],
    )
    z_scores = {
        f"{name}_z": expr(f"zeroifnull(({name} - {name}_mean) / {name}_spread)")
        for name in factor_names
    }
    return (
        factors.join(sector_stats, "sector_name")
        .withColumns(z_scores)
        .select(
            "ticker",
            "sector_name",
            *z_scores,
            (sum(map(col, z_scores)) / len(factor_names)).alias("score"),
        )
    )


def composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank securities on the sum of their momentum, value and earnings-surprise ranks."""
    data = MarketData(spark, data_dir)
    return rank_on_composite(
        data.prices, data.fundamentals, data.estimates, data.listings
    )


def composite_score_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the monthly composite ranking without look-ahead bias and write it partitioned by month."""
    data = MarketData(spark, data_dir)
    scores = compute_monthly_composite_scores(
        data.prices, data.fundamentals, data.estimates
    )
    ranked = with_rankings(
        scores, composite_rank=rank("composite_score", within=["month"])
    )
    path = f"{output_dir or new_scratch_path(spark, 'history')}/composite_score_history"
    # Rebalance to avoid small files and to split skewed months that are too large for one task.
    return Table(spark, path, layout={"ranked_in": col("month")}).replace(
        ranked.hint("rebalance", "month")
    )


def cross_factor_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag value traps, confirmed trends and earnings beats that are not yet priced in."""
    data = MarketData(spark, data_dir)
    return flag_factor_signals(
        data.prices, data.fundamentals, data.estimates, data.securities
    )


def sector_neutral_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score securities against their own sector, so that no sector dominates the ranking."""
    data = MarketData(spark, data_dir)
    return score_within_sectors(
        data.prices, data.fundamentals, data.estimates, data.listings
    )
