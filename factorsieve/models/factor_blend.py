"""Learn weights for the momentum, value and earnings surprise factors."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    hypot,
    isnotnull,
    lit,
    zeroifnull,
)

from factorsieve.factors.surprise import compute_earnings_surprises, normalised_surprise
from factorsieve.factors.valuation import join_latest_published_quarter
from factorsieve.factors.windows import trailing_window
from factorsieve.folders import materialise
from factorsieve.models.fitting import fit_linear_score
from factorsieve.research.factor_payoffs import compute_momentum_value_exposures
from factorsieve.sources.market import MarketData

FIRST_SCORED_MONTH = date(2025, 1, 1)
# The prior assumes only a weak momentum effect.
_PRIOR_WEIGHTS = {
    "trend": 0.1,
    "cheapness": 0.0,
    "last_margin": 0.0,
    "usual_margin": 0.0,
}


def build_blend_features(
    prices: DataFrame, fundamentals: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Build the return and point-in-time factors (as of month start) for each security and month with non-null momentum."""
    surprises = compute_earnings_surprises(estimates).select(
        "security_id",
        "fiscal_quarter",
        normalised_surprise().alias("last_margin"),
        avg(normalised_surprise())
        .over(trailing_window(4, "fiscal_quarter"))
        .alias("usual_margin"),
    )
    exposures = compute_momentum_value_exposures(prices, fundamentals).filter(
        "momentum IS NOT NULL"
    )
    return join_latest_published_quarter(exposures, surprises, on=col("month")).fillna(
        0.0, ["last_margin", "usual_margin"]
    )


def fit_factor_blend(inputs: DataFrame, score_from: date) -> DataFrame:
    """Fit a ridge regression of market-relative returns on the factors, and score months from ``score_from`` onwards.

    Returns, momentum and value have extreme outliers, so each is first scaled by its training-period
    quartiles and soft-clipped to between -1 and 1. A missing factor is imputed as 0 (neutral).
    """
    inputs = materialise(inputs)
    is_scored = col("month") >= score_from
    is_training = ~is_scored & isnotnull("monthly_return")
    source_columns = {
        "trend": "momentum",
        "cheapness": "value",
        "outcome": "monthly_return",
    }
    quartiles = inputs.filter(is_training).approxQuantile(
        list(source_columns.values()), [0.25, 0.75], 1e-4
    )
    features = inputs.withColumns(
        {
            name: _soft_clip(column, *bounds)
            for (name, column), bounds in zip(source_columns.items(), quartiles)
        }
    )

    training_data = features.filter(is_training)
    # Small enough to broadcast: one row per calendar month.
    market_means = broadcast(
        training_data.groupBy("month").agg(avg("outcome").alias("market_outcome"))
    )
    score = fit_linear_score(
        training_data.join(market_means, "month"),
        expr("outcome - market_outcome"),
        _PRIOR_WEIGHTS,
    )
    return features.filter(is_scored).select(
        "security_id",
        "month",
        "momentum",
        col("monthly_return").alias("actual_return"),
        score.alias("score"),
    )


def _soft_clip(column: str, lower: float = 0.0, upper: float = 0.0) -> Column:
    scaled = (col(column) - (lower + upper) / 2) / (upper - lower or 1.0)
    return zeroifnull(scaled / hypot(scaled, lit(1.0)))


def learned_composite_score(
    spark: SparkSession, data_dir: str, score_from: date = FIRST_SCORED_MONTH
) -> DataFrame:
    """Blend momentum, value and surprise with weights learned from history, instead of an equal-weighted rank sum."""
    data = MarketData(spark, data_dir)
    return fit_factor_blend(
        build_blend_features(data.prices, data.fundamentals, data.estimates), score_from
    )
