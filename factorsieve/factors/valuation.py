"""Price-to-earnings (P/E) and price-to-book (P/B) ratios. P/E uses quarterly EPS, not annual EPS."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from factorsieve.functions.arithmetic import ratio
from factorsieve.functions.dates import publication_date
from factorsieve.operators.asof import join_as_of
from factorsieve.operators.keyed import get_last_per_key
from factorsieve.sources.market import MarketData


def filter_quarters_with_eps(
    fundamentals: DataFrame, positive_only: bool = False
) -> DataFrame:
    """Return per-share metrics for quarters with non-null EPS, or positive EPS if ``positive_only`` is set."""
    valid_df = fundamentals.filter("eps > 0" if positive_only else "eps IS NOT NULL")
    return valid_df.select(
        "security_id", "fiscal_quarter", "eps", "book_value_per_share"
    )


def get_latest_quarter(quarters_df: DataFrame) -> DataFrame:
    """Return the row with the latest ``fiscal_quarter`` for each security."""
    return get_last_per_key(quarters_df, ["security_id"], "fiscal_quarter")


def join_latest_published_quarter(
    df: DataFrame, quarters_df: DataFrame, on: Column
) -> DataFrame:
    """As-of join each row to its security's latest quarter published by ``on``. Unmatched rows get nulls."""
    return join_as_of(
        df, quarters_df, key="security_id", at=on, known_from=publication_date()
    )


def get_latest_prices(prices: DataFrame) -> DataFrame:
    """Return ``date`` and ``adj_close`` from each security's latest row, even if the price is stale or null."""
    return get_last_per_key(
        prices.select("security_id", "date", "adj_close"), ["security_id"], "date"
    )


def with_valuation_ratios(df: DataFrame) -> DataFrame:
    """Add the unrounded ``pe_ratio`` and ``pb_ratio``."""
    return df.withColumns(
        {
            "pe_ratio": ratio("adj_close", "eps"),
            "pb_ratio": ratio("adj_close", "book_value_per_share"),
        }
    )


def compute_current_valuation(
    prices: DataFrame, fundamentals: DataFrame, positive_eps: bool = False
) -> DataFrame:
    """Compute P/E and P/B from each security's latest price and latest quarter with EPS, without aligning dates."""
    latest_quarter_df = get_latest_quarter(
        filter_quarters_with_eps(fundamentals, positive_eps)
    )
    return with_valuation_ratios(
        get_latest_prices(prices).join(latest_quarter_df, "security_id")
    )


def compute_daily_valuation(prices: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Compute P/E and P/B for each price row from the latest quarter with EPS published by that date."""
    closes_df = prices.select("security_id", "date", "adj_close")
    return with_valuation_ratios(
        join_latest_published_quarter(
            closes_df, filter_quarters_with_eps(fundamentals), on=col("date")
        )
    )


def valuation_ratios(
    spark: SparkSession, data_dir: str, positive_eps: bool = False
) -> DataFrame:
    """Compute each security's current P/E and P/B, unrounded and unfiltered, with the price and quarter dates."""
    data = MarketData(spark, data_dir)
    return compute_current_valuation(data.prices, data.fundamentals, positive_eps)


def point_in_time_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute P/E and P/B for every security and date, using only fundamentals published by that date."""
    data = MarketData(spark, data_dir)
    valuation_df = compute_daily_valuation(data.prices, data.fundamentals)
    return valuation_df.select(
        "security_id", "date", "fiscal_quarter", "pe_ratio", "pb_ratio"
    )
