"""Ingest raw price bars into the daily prices table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from factorsieve.conventions import LOAD_DATE
from factorsieve.folders import materialise
from factorsieve.functions.dates import subtract_months
from factorsieve.ingest.facts import Facts, exceeds, load_one_table
from factorsieve.operators.keyed import get_first_per_key
from factorsieve.sources.market import MarketData
from factorsieve.sources.schemas import DAILY_PRICES, FEED_BARS

LOOKBACK_YEARS = 2


def get_lookback_start(load_date: date) -> date:
    """Return the earliest price date included in a load."""
    return subtract_months(load_date, 12 * LOOKBACK_YEARS)


def normalise_bars(feed: DataFrame, start_date: date | None = None) -> DataFrame:
    """Drop bars with a null symbol or timestamp, or before ``start_date``, and add the exchange-local ``date``.

    Bars arrive already adjusted, so ``adj_close`` is a copy of ``close``.
    """
    bars = feed.filter("symbol IS NOT NULL AND ts IS NOT NULL")
    if start_date is not None:
        bars = bars.filter(col("ts") >= lit(start_date).cast("timestamp_ntz"))
    return bars.withColumns({"date": to_date("ts"), "adj_close": col("close")})


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the first bar received for each symbol and date, even if its values are missing."""
    return get_first_per_key(bars, ["symbol", "date"], "seq")


def prepare_prices(feed: DataFrame, load_date: date) -> Facts:
    """Build the daily price facts for the lookback period."""
    start_date = get_lookback_start(load_date)
    bars = normalise_bars(feed, start_date)
    return Facts(
        DAILY_PRICES,
        rows=deduplicate_bars(bars),
        unfit_symbols=_find_overflowing_symbols(bars),
        fault="price_range",
        since=start_date,
    )


def _find_overflowing_symbols(bars: DataFrame) -> DataFrame:
    """Return the symbols whose first bar on any date overflows the storage types.

    Overflows are rare, so deduplicating only the affected keys takes two scans and avoids a large shuffle.
    """
    join_keys = ["symbol", "date"]
    overflows = materialise(
        bars.filter(exceeds(DAILY_PRICES))
        .groupBy(join_keys)
        .agg(F.min("seq").alias("first_unfit"))
    )
    return (
        deduplicate_bars(bars.join(overflows, join_keys))
        .filter("seq = first_unfit")
        .select("symbol")
        .distinct()
    )


def append_prices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Convert raw price bars to daily rows and append those not already stored (first write wins).

    A stock split between loads therefore leaves a spurious price jump, which ``merge_restated_prices`` corrects.
    """
    data = MarketData(spark, data_dir)
    return load_one_table(
        data, prepare_prices(data.read(FEED_BARS), load_date), store_dir
    )
