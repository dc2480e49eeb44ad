"""Value screens on price-to-earnings and price-to-book."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from factorsieve.factors.valuation import compute_current_valuation
from factorsieve.folders import materialise
from factorsieve.functions.arithmetic import rounded_ratio
from factorsieve.operators.ordering import compute_medians, ntile, rank, with_rankings
from factorsieve.sources.market import Listings, MarketData


def _with_rounded_ratios(valuation: DataFrame) -> DataFrame:
    return valuation.withColumns(
        {
            "pe_ratio": rounded_ratio("adj_close", "eps", 2),
            "pb_ratio": rounded_ratio("adj_close", "book_value_per_share", 2),
        }
    )


def rank_on_value(
    valuation: DataFrame, listings: Listings, buckets: int = 5
) -> DataFrame:
    """Assign sector ranks and P/E buckets to securities with a positive P/E, lowest first.

    The ratios are rounded before filtering and ranking. Negative P/B values rank first and nulls last.
    """
    candidates = (
        _with_rounded_ratios(valuation)
        .filter("pe_ratio > 0")
        .transform(listings.label)
        .withColumn("current_price", col("adj_close").cast("double"))
        .select(
            "ticker",
            "company_name",
            "sector_name",
            "fiscal_quarter",
            "current_price",
            "pe_ratio",
            "pb_ratio",
        )
    )
    return with_rankings(
        candidates,
        sector_pe_rank=rank("pe_ratio", within=["sector_name"]),
        sector_pb_rank=rank("pb_ratio", within=["sector_name"]),
        pe_quintile=ntile(buckets, "pe_ratio", "ticker"),
    ).orderBy("pe_ratio", "ticker")


def bucket_within_band(
    valuation: DataFrame, listings: Listings, low: float, high: float
) -> DataFrame:
    """Assign quintiles by unrounded P/E to securities with a P/E between ``low`` and ``high``.

    Rows with a null P/B count towards the quintiles and are dropped afterwards.
    """
    candidates = (
        valuation.filter(col("pe_ratio").between(low, high))
        .transform(listings.label)
        .select(
            "ticker",
            "sector_name",
            col("pe_ratio").alias("unrounded_pe"),
            rounded_ratio("adj_close", "eps", 1).alias("pe_ratio"),
            rounded_ratio("adj_close", "book_value_per_share", 2).alias("pb_ratio"),
        )
    )
    return (
        with_rankings(candidates, pe_quintile=ntile(5, "unrounded_pe", "ticker"))
        .filter("pb_ratio IS NOT NULL")
        .drop("unrounded_pe")
        .orderBy("pe_ratio", "ticker")
    )


def assign_quadrants(valuation: DataFrame, listings: Listings) -> DataFrame:
    """Assign securities with positive P/E and P/B to quadrants, split at the exact median of each ratio."""
    ratios = materialise(
        _with_rounded_ratios(valuation)
        .filter("pe_ratio > 0 AND pb_ratio > 0")
        .transform(listings.label)
        .select("ticker", "sector_name", "pe_ratio", "pb_ratio")
    )
    unpivoted = ratios.unpivot([], ["pe_ratio", "pb_ratio"], "ratio", "value")
    medians = dict(compute_medians(unpivoted, "value", within=["ratio"]).collect())
    median_pe, median_pb = (
        lit(medians.get(name)).cast("double") for name in ("pe_ratio", "pb_ratio")
    )

    low_pe = col("pe_ratio") <= median_pe
    low_pb = col("pb_ratio") <= median_pb
    quadrant = (
        when(low_pe & low_pb, "deep value")
        .when(low_pe, "cheap earnings")
        .when(low_pb, "cheap book")
        .otherwise("premium")
    )
    return ratios.withColumns(
        {"median_pe": median_pe, "median_pb": median_pb, "quadrant": quadrant}
    )


def value_screen(spark: SparkSession, data_dir: str, buckets: int = 5) -> DataFrame:
    """Rank securities on P/E and P/B within their sector, with P/E quintiles across the universe."""
    data = MarketData(spark, data_dir)
    return rank_on_value(
        compute_current_valuation(data.prices, data.fundamentals),
        data.listings,
        buckets,
    )


def bounded_value_screen(
    spark: SparkSession, data_dir: str, low: float = 0.0, high: float = 100.0
) -> DataFrame:
    """Report P/E, P/B and P/E quintile for securities with a P/E between ``low`` and ``high``."""
    data = MarketData(spark, data_dir)
    return bucket_within_band(
        compute_current_valuation(data.prices, data.fundamentals),
        data.listings,
        low,
        high,
    )


def deep_value_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each security to a P/E and P/B quadrant to identify those that are cheap on one or both ratios."""
    data = MarketData(spark, data_dir)
    return assign_quadrants(
        compute_current_valuation(data.prices, data.fundamentals), data.listings
    )
