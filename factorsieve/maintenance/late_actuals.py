"""Backfill reported earnings that arrived after their quarter was stored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull

from factorsieve.folders import materialise
from factorsieve.ingest.estimates import parse_earnings
from factorsieve.ingest.facts import symbol_ids
from factorsieve.operators.keyed import get_last_per_key
from factorsieve.sources.market import MarketData, MarketStore
from factorsieve.sources.schemas import ANALYST_ESTIMATES, FEED_EARNINGS

_KEY = list(ANALYST_ESTIMATES.key)


def get_latest_actuals(feed: DataFrame, securities: DataFrame) -> DataFrame:
    """Return the latest parseable actual per security and quarter as ``reported``, regardless of its estimate."""
    valid_actuals = parse_earnings(feed).filter("eps_actual IS NOT NULL")
    return (
        get_last_per_key(valid_actuals, ["symbol", "fiscal_quarter"], "seq")
        .join(symbol_ids(securities), "symbol")
        .select(*_KEY, col("eps_actual").alias("reported"))
    )


def backfill_actuals(store: MarketStore, actuals: DataFrame) -> DataFrame:
    """Backfill null actuals in the store and return the applied updates. All other values are unchanged."""
    estimates = store.estimates
    updates = materialise(
        actuals.join(estimates.filter("eps_actual IS NULL"), _KEY, "left_semi")
    )
    if not updates.isEmpty():
        backfilled = estimates.join(updates, _KEY, "left").withColumn(
            "eps_actual", coalesce("eps_actual", "reported")
        )
        store.table(ANALYST_ESTIMATES).replace(backfilled)
    return updates


def merge_late_actuals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill late-arriving reported earnings, which the insert-only load skips."""
    data = MarketData(spark, data_dir)
    store = MarketStore.copy_of(data, store_dir, [ANALYST_ESTIMATES])
    updates = backfill_actuals(
        store, get_latest_actuals(data.read(FEED_EARNINGS), store.securities)
    )
    merged = store.estimates.join(updates, _KEY, "left")
    return merged.select(
        *ANALYST_ESTIMATES.columns, isnotnull("reported").alias("was_filled")
    )
