"""Find and repair stored prices that a later split or dividend has made stale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, median, when

from factorsieve.functions.arithmetic import ratio, to_ticks
from factorsieve.functions.conversion import overflows, cast_to_storage_type
from factorsieve.ingest.facts import symbol_ids
from factorsieve.ingest.prices import normalise_bars
from factorsieve.operators.keyed import get_last_per_key
from factorsieve.sources.market import MarketData, MarketStore
from factorsieve.sources.schemas import DAILY_PRICES, FEED_BARS, PRICE
from factorsieve.sources.table import Table

_KEY = list(DAILY_PRICES.key)
# The smallest close that is still positive when rounded to four decimals.
_MIN_STORABLE_CLOSE = 0.00005
# A day counts as changed if the prices differ by more than the stored price divided by this value.
_INVERSE_TOLERANCE = 1000


def join_latest_close(
    prices: DataFrame, securities: DataFrame, feed: DataFrame
) -> DataFrame:
    """Inner-join stored prices to the feed's latest positive, storable close, adding ``symbol`` and ``new_close``."""
    valid_bars = normalise_bars(feed).filter(
        (col("close") >= _MIN_STORABLE_CLOSE) & ~overflows("close", PRICE)
    )
    closes = get_last_per_key(valid_bars, ["symbol", "date"], "seq").withColumn(
        "new_close", cast_to_storage_type("close", PRICE)
    )
    prices_with_symbol = prices.join(symbol_ids(securities), "security_id")
    return prices_with_symbol.join(
        closes.select("symbol", "date", "new_close"), ["symbol", "date"]
    )


def compare_price_histories(
    prices: DataFrame, securities: DataFrame, feed: DataFrame
) -> DataFrame:
    """Count the days on which feed and stored prices differ, and compute the median price ratio, per ticker."""
    stored_ticks = to_ticks("adj_close")
    feed_ticks = to_ticks("new_close")
    changed_date = when(
        F.abs(feed_ticks - stored_ticks) * _INVERSE_TOLERANCE > stored_ticks,
        col("date"),
    )
    return (
        join_latest_close(prices.filter("adj_close > 0"), securities, feed)
        .groupBy(col("symbol").alias("ticker"))
        .agg(
            count("*").alias("compared_days"),
            count(changed_date).alias("changed_days"),
            F.min(changed_date).alias("first_changed"),
            F.max(changed_date).alias("last_changed"),
            median(ratio("new_close", "adj_close")).alias("median_ratio"),
        )
        .withColumn("needs_rebuild", expr("changed_days * 2 > compared_days"))
    )


def repair_prices(store: MarketStore, feed: DataFrame) -> DataFrame:
    """Update ``close`` and ``adj_close`` where the adjusted close differs from the feed, and return the corrections.

    Corrections are first logged to the store's ``price_corrections``. The price table is then replaced
    atomically, so readers see either all of them or none.
    """
    prices = store.prices
    corrections = Table(store.spark, f"{store.folder}/price_corrections").append(
        join_latest_close(prices, store.securities, feed)
        .filter("adj_close IS DISTINCT FROM new_close")
        .select(*_KEY, col("adj_close").alias("old_adj_close"), "new_close")
    )
    if not corrections.isEmpty():
        repaired_columns = {
            column: coalesce("new_close", column) for column in ("close", "adj_close")
        }
        store.table(DAILY_PRICES).replace(
            prices.join(corrections, _KEY, "left").withColumns(repaired_columns)
        )
    return corrections


def price_restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's price history with the stored one to find securities that need rebuilding."""
    data = MarketData(spark, data_dir)
    return compare_price_histories(data.prices, data.securities, data.read(FEED_BARS))


def merge_restated_prices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update stored closes from the re-adjusted feed (last write wins), without inserting or deleting rows."""
    data = MarketData(spark, data_dir)
    store = MarketStore(spark, store_dir, source=data)
    corrections = repair_prices(store, data.read(FEED_BARS))
    # A repair writes the whole table, so a new store needs a plain copy only if there were no corrections.
    store.set_up([DAILY_PRICES])
    is_updated = isnotnull("new_close")
    return store.prices.join(corrections, _KEY, "left").select(
        *_KEY,
        "close",
        "adj_close",
        when(is_updated, col("old_adj_close"))
        .otherwise(col("adj_close"))
        .alias("old_adj_close"),
        is_updated.alias("updated"),
    )
