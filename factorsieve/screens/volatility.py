"""Volatility screens."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorsieve.conventions import AS_OF, TRADING_DAYS_PER_YEAR
from factorsieve.factors.volatility import ROLLING_WINDOW_DAYS, with_price_volatility
from factorsieve.functions.dates import subtract_months
from factorsieve.operators.keyed import filter_by_keys
from factorsieve.sources.market import MarketData


def compute_volatility_by_ticker(
    prices: DataFrame,
    securities: DataFrame,
    days: int = ROLLING_WINDOW_DAYS,
    periods: int = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Compute ``vol_pct`` for every price row of the given securities, sorted by ticker and date."""
    # Tickers also uniquely identify securities. Range partitioning on them lets the window and sort share a shuffle.
    labelled = prices.join(securities, "security_id").select(
        "ticker", "date", "adj_close"
    )
    return (
        with_price_volatility(
            labelled.repartitionByRange("ticker"), days, periods, security="ticker"
        )
        .select("ticker", "date", "vol_pct")
        .orderBy("ticker", "date")
    )


def rolling_volatility(
    spark: SparkSession,
    data_dir: str,
    days: int = ROLLING_WINDOW_DAYS,
    periods: int = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Report annualised 20-day volatility of price levels for every security and date."""
    data = MarketData(spark, data_dir)
    volatility = compute_volatility_by_ticker(
        data.prices, data.securities, days, periods
    )
    return volatility.withColumnRenamed("vol_pct", "annualised_vol_pct")


def watchlist_volatility(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    watchlist: Sequence[str] | None = None,
) -> DataFrame:
    """Report one year of 20-day volatility for a watchlist, defaulting to the one in ``data_dir``.

    Older prices are filtered out before the window is applied, so each ticker's first rows have partial frames.
    """
    data = MarketData(spark, data_dir)
    recent_prices = data.prices_since(subtract_months(as_of, 12))
    watchlist_securities = data.watched(watchlist)
    return compute_volatility_by_ticker(
        filter_by_keys(recent_prices, watchlist_securities, "security_id"),
        watchlist_securities,
    )
