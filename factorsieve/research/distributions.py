"""Approximate distributions of daily values, using mergeable quantile sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from factorsieve.factors.returns import compute_valid_daily_returns
from factorsieve.factors.valuation import compute_daily_valuation
from factorsieve.folders import materialise
from factorsieve.functions.arithmetic import rounded_ratio
from factorsieve.functions.arrays import double_array_literal, search_sorted
from factorsieve.functions.dates import month_start
from factorsieve.sources.market import Listings, MarketData

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_PERCENTILE_STEPS = 500


def compute_return_quantiles(prices: DataFrame, listings: Listings) -> DataFrame:
    """Compute five approximate quantiles of pooled daily returns per sector and month, without interpolation."""
    quantiles = percentile_approx(
        "daily_return", list(RETURN_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        compute_valid_daily_returns(prices)
        .transform(listings.label)
        .groupBy("sector_name", month_start("date").alias("month"))
        .agg(
            count("*").alias("return_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(RETURN_QUANTILES)
            ],
        )
    )


def with_percentile(df: DataFrame, column: str) -> DataFrame:
    """Add the ``percentile`` rank of a double column, accurate to within 0.003, without a global sort.

    The first pass computes approximate quantile boundaries, and the second assigns each row to a bucket.
    """
    df = materialise(df)
    probabilities = [
        step / _PERCENTILE_STEPS for step in range(1, _PERCENTILE_STEPS + 1)
    ]
    boundaries = double_array_literal(
        df.approxQuantile(column, probabilities, 1 / _QUANTILE_ACCURACY)
    )
    return df.withColumn(
        "percentile",
        search_sorted(boundaries, col(column), len(probabilities)) / len(probabilities),
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns for each sector and month."""
    data = MarketData(spark, data_dir)
    return compute_return_quantiles(data.prices, data.listings)


def approx_pe_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentile rank of each positive daily P/E across all securities and dates."""
    data = MarketData(spark, data_dir)
    pe_ratios = (
        compute_daily_valuation(data.prices, data.fundamentals)
        .filter("adj_close > 0 AND eps > 0")
        .select(
            "security_id",
            "date",
            rounded_ratio("adj_close", "eps", 2).alias("pe_ratio"),
        )
    )
    return with_percentile(pe_ratios, "pe_ratio")
