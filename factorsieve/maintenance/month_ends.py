"""Incrementally refresh the month-end price table from new bars, without rescanning daily prices.

Each row tracks its counted days in the ``days`` bitmask, one bit per day of the month. The mask alone
identifies new bars, so late bars are merged into their month and duplicates are never counted twice.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, lit, max_by

from factorsieve.conventions import LOAD_DATE
from factorsieve.folders import materialise
from factorsieve.functions.conversion import cast_to_storage_type
from factorsieve.functions.dates import day_of_month_bit, month_start
from factorsieve.ingest.facts import symbol_ids
from factorsieve.ingest.prices import (
    normalise_bars,
    deduplicate_bars,
    get_lookback_start,
)
from factorsieve.operators.day_sets import exclude_known_days
from factorsieve.sources.market import MarketData, MarketStore
from factorsieve.sources.schemas import FEED_BARS, PRICE
from factorsieve.sources.table import Table

_KEY = ["security_id", "month"]


def get_month_end_table(store: MarketStore) -> Table:
    """Return the store's month-end price table."""
    return Table(store.spark, f"{store.folder}/month_end_prices", key=_KEY)


def build_month_ends(prices: DataFrame) -> DataFrame:
    """Aggregate stored daily prices into month-end rows."""
    return _combine(_to_monthly_rows(prices, col("adj_close"), new=False))


def refresh_month_ends(table: Table, bars: DataFrame, securities: DataFrame) -> None:
    """Merge each day's first dated bar into the table, upserting only the months with new bars."""
    ids = symbol_ids(securities)
    new_bars = exclude_known_days(
        deduplicate_bars(bars), table.read().join(ids, "security_id"), "symbol"
    ).join(ids, "symbol")
    increments = materialise(
        _combine(
            _to_monthly_rows(new_bars, cast_to_storage_type("close", PRICE), new=True)
        )
    )
    if not increments.isEmpty():
        table.upsert(
            _combine(
                table.read(matching=increments.select(_KEY)).unionByName(increments)
            )
        )


def _to_monthly_rows(daily_rows: DataFrame, price: Column, new: bool) -> DataFrame:
    """Convert each daily row to a partial monthly aggregate for ``_combine``."""
    return daily_rows.select(
        "security_id",
        month_start("date").alias("month"),
        lit(int(new)).alias("new_bars"),
        col("date").alias("last_date"),
        price.alias("month_end_price"),
        day_of_month_bit("date").alias("days"),
    )


def _combine(partial_aggregates: DataFrame) -> DataFrame:
    return partial_aggregates.groupBy(_KEY).agg(
        bit_count(bit_or("days")).cast("bigint").alias("bar_count"),
        F.sum("new_bars").alias("new_bars"),
        F.max("last_date").alias("last_date"),
        max_by("month_end_price", "last_date").alias("month_end_price"),
        bit_or("days").alias("days"),
    )


def refresh_month_end_prices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Build the month-end price table if it is missing, then update the months affected by new or late bars."""
    data = MarketData(spark, data_dir)
    store = MarketStore(spark, store_dir, source=data)
    table = get_month_end_table(store)
    if not table.exists():
        table.replace(build_month_ends(store.prices))
    refresh_month_ends(
        table,
        normalise_bars(data.read(FEED_BARS), get_lookback_start(load_date)),
        store.securities,
    )
    return table.read().drop("days")
