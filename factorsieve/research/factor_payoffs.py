"""Measure how well point-in-time momentum, value and surprise exposures predict monthly returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    sqrt,
    try_divide,
    var_pop,
)

from factorsieve.factors.momentum import compute_monthly_momentum
from factorsieve.factors.surprise import compute_earnings_surprises
from factorsieve.factors.valuation import (
    filter_quarters_with_eps,
    join_latest_published_quarter,
)
from factorsieve.functions.arithmetic import ratio
from factorsieve.operators.ordering import average_rank, with_rankings
from factorsieve.sources.market import MarketData

FACTORS = ("momentum", "value", "surprise")

# Two regressors are treated as collinear when their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12


def compute_momentum_value_exposures(
    prices: DataFrame, fundamentals: DataFrame
) -> DataFrame:
    """Return each security's ``monthly_return`` with its ``momentum`` and earnings yield as of month start."""
    monthly = join_latest_published_quarter(
        compute_monthly_momentum(prices),
        filter_quarters_with_eps(fundamentals),
        on=col("month"),
    )
    return monthly.select(
        "security_id",
        "month",
        "monthly_return",
        "momentum",
        ratio("eps", "previous_price").alias("value"),
    )


def compute_factor_exposures(
    prices: DataFrame, fundamentals: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Extend ``compute_momentum_value_exposures`` with the latest ``surprise`` published as of month start."""
    surprises = compute_earnings_surprises(estimates).select(
        "security_id", "fiscal_quarter", col("surprise").cast("double")
    )
    exposures = compute_momentum_value_exposures(prices, fundamentals)
    return join_latest_published_quarter(exposures, surprises, on=col("month")).drop(
        "fiscal_quarter"
    )


def compute_rank_correlations(exposures: DataFrame) -> DataFrame:
    """Compute each factor's Spearman correlation with returns, for months with at least three securities."""
    group_keys = ["factor", "month"]
    # Round to ten decimals so that floating-point noise cannot break ties.
    pairs = (
        exposures.withColumn("outcome", F.round("monthly_return", 10))
        .unpivot(
            ["security_id", "month", "outcome"], list(FACTORS), "factor", "exposure"
        )
        .dropna()
        .withColumn("exposure", F.round("exposure", 10))
    )
    ranks = with_rankings(
        pairs,
        x=average_rank("exposure", within=group_keys),
        y=average_rank("outcome", within=group_keys),
    )
    correlation = try_divide(covar_pop("x", "y"), sqrt(var_pop("x") * var_pop("y")))
    return (
        ranks.groupBy(group_keys)
        .agg(count("*").alias("security_count"), correlation.alias("rank_correlation"))
        .filter("security_count >= 3")
    )


def regress_by_month(exposures: DataFrame) -> DataFrame:
    """Fit an OLS regression of returns on momentum and value for each month that has a unique solution.

    The means and covariances come from a single aggregation, and both slopes are solved in closed form.
    """
    moments = (
        exposures.selectExpr(
            "month", "momentum AS m", "value AS v", "monthly_return AS r"
        )
        .dropna()
        .groupBy("month")
        .agg(
            count("*").alias("security_count"),
            *[avg(column).alias(f"mean_{column}") for column in "mvr"],
            *[
                covar_pop(*pair).alias(pair)
                for pair in ("mm", "vv", "rr", "mv", "mr", "vr")
            ],
        )
        .withColumn("determinant", expr("mm * vv - mv * mv"))
        .filter(
            (col("security_count") >= 4)
            & (col("determinant") > expr("mm * vv") * _COLLINEARITY_TOLERANCE)
        )
    )
    return moments.withColumns(
        {
            "momentum_premium": expr("(mr * vv - vr * mv) / determinant"),
            "value_premium": expr("(vr * mm - mr * mv) / determinant"),
        }
    ).selectExpr(
        "month",
        "security_count",
        "mean_r - momentum_premium * mean_m - value_premium * mean_v AS intercept",
        "momentum_premium",
        "value_premium",
        "try_divide(momentum_premium * mr + value_premium * vr, rr) AS r_squared",
    )


def factor_information_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rank information coefficients for point-in-time momentum, value and surprise."""
    data = MarketData(spark, data_dir)
    return compute_rank_correlations(
        compute_factor_exposures(data.prices, data.fundamentals, data.estimates)
    )


def monthly_factor_premia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly momentum and value premia by cross-sectional regression."""
    data = MarketData(spark, data_dir)
    return regress_by_month(
        compute_momentum_value_exposures(data.prices, data.fundamentals)
    )
