"""Market-cap weights and cap-weighted returns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from factorsieve.factors.returns import compute_calendar_month_returns
from factorsieve.factors.valuation import (
    get_latest_prices,
    get_latest_quarter,
    join_latest_published_quarter,
)
from factorsieve.folders import materialise
from factorsieve.operators.ordering import (
    RankPosition,
    custom_ranking,
    running_total,
    with_rankings,
)
from factorsieve.sources.market import Listings, MarketData

# Maximum weight of a security, as a multiple of the equal weight in its sector.
WEIGHT_CAP_MULTIPLE = 3.0


def _get_share_counts(fundamentals: DataFrame) -> DataFrame:
    return fundamentals.filter("shares_outstanding > 0").select(
        "security_id", "fiscal_quarter", "shares_outstanding"
    )


def compute_market_values(prices: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Compute each security's market value from its latest positive price and latest positive share count."""
    return (
        get_latest_prices(prices.filter("adj_close > 0"))
        .join(get_latest_quarter(_get_share_counts(fundamentals)), "security_id")
        .selectExpr(
            "security_id", "double(adj_close * shares_outstanding) AS market_value"
        )
    )


def compute_capped_weights(
    market_values: DataFrame, multiple: float = WEIGHT_CAP_MULTIPLE
) -> DataFrame:
    """Weight securities by ``market_value`` within each sector, redistributing any weight above the cap.

    Iterative capping and redistribution converges to ``min(ceiling, scale * market_value)``. Each security
    yields a candidate scale by assuming that exactly the larger securities are capped. An incorrect assumption
    overstates the weights and so understates the scale, so the maximum is correct and no iteration is needed.
    """
    if multiple < 1:
        raise ValueError("weights below an equal share cannot add up to 1")

    def remaining_weight(position: RankPosition) -> Column:
        return 1 - (position.size - position.through) * multiple / position.size

    market_values = materialise(market_values)
    sector_key = ["sector_name"]
    candidates = with_rankings(
        market_values,
        left_over=custom_ranking(remaining_weight, "market_value", within=sector_key),
        uncapped_value=running_total("market_value", "market_value", within=sector_key),
    )
    sector_stats = candidates.groupBy(sector_key).agg(
        F.max(col("left_over") / col("uncapped_value")).alias("scale"),
        (multiple / count("*")).alias("ceiling"),
        F.sum("market_value").alias("total"),
    )
    return market_values.join(sector_stats, sector_key).selectExpr(
        *market_values.columns,
        "market_value / total AS raw_weight",
        "least(ceiling, market_value * scale) AS weight"
    )


def compute_value_weighted_returns(
    prices: DataFrame, fundamentals: DataFrame, listings: Listings
) -> DataFrame:
    """Compute monthly sector returns, weighted by point-in-time market value at the start of the month."""
    market_value = col("opening_price").cast("double") * col("shares_outstanding")
    monthly_return = col("monthly_return")
    return (
        join_latest_published_quarter(
            compute_calendar_month_returns(prices),
            _get_share_counts(fundamentals),
            on=col("month"),
        )
        .filter("shares_outstanding IS NOT NULL")
        .transform(listings.label)
        .groupBy("month", "sector_name")
        .agg(
            count("*").alias("members"),
            (F.sum(market_value * monthly_return) / F.sum(market_value)).alias(
                "weighted_return"
            ),
            avg(monthly_return).alias("equal_return"),
            F.sum(market_value).alias("value"),
        )
        .withColumn(
            "market_weight",
            col("value") / F.sum("value").over(Window.partitionBy("month")),
        )
        .withColumn("contribution", expr("market_weight * weighted_return"))
        .drop("value")
    )


def capped_sector_weights(
    spark: SparkSession, data_dir: str, multiple: float = WEIGHT_CAP_MULTIPLE
) -> DataFrame:
    """Compute capped market-value weights within each sector, redistributing the excess to uncapped securities."""
    data = MarketData(spark, data_dir)
    market_values = data.listings.label(
        compute_market_values(data.prices, data.fundamentals)
    )
    return compute_capped_weights(
        market_values.select("ticker", "sector_name", "market_value"), multiple
    )


def cap_weighted_sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cap-weighted monthly sector returns and each sector's contribution to the market return."""
    data = MarketData(spark, data_dir)
    return compute_value_weighted_returns(data.prices, data.fundamentals, data.listings)
