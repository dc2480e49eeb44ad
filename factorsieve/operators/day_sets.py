"""Sets of dates stored as bitmasks: one ``days`` integer per key and ``month``, with one bit per day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    explode,
    last_day,
    map_from_entries,
    sequence,
    struct,
)

from factorsieve.folders import materialise
from factorsieve.functions.dates import day_of_month_bit, month_start

# Session config key for the maximum number of months to broadcast, across all keys. Each takes about ten bytes.
MAX_BROADCAST_MONTHS = "spark.factorsieve.maxBroadcastMonths"
_DEFAULT_MAX_BROADCAST_MONTHS = 3_000_000


def build_day_sets(df: DataFrame, key: str) -> DataFrame:
    """Aggregate ``date`` values into one bitmask per key and month."""
    return df.groupBy(key, month_start("date").alias("month")).agg(
        bit_or(day_of_month_bit("date")).alias("days")
    )


def exclude_known_days(df: DataFrame, day_sets_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``date`` is not in their key's set in ``day_sets_df``.

    Designed for input aggregated by key and date. If the sets are small enough they are broadcast,
    and Spark filters out known days before aggregating, so only new days are shuffled.
    Otherwise the sets are exploded into dates and the anti join reuses the aggregation's partitioning.
    """
    masks_df = materialise(day_sets_df.select(col(key).alias("_key"), "month", "days"))
    same_key = col(key) == col("_key")
    if masks_df.count() <= int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_MONTHS, str(_DEFAULT_MAX_BROADCAST_MONTHS)
        )
    ):
        masks_by_month = map_from_entries(collect_list(struct("month", "days")))
        lookup_df = masks_df.groupBy("_key").agg(masks_by_month.alias("_sets"))
        is_known = (
            col("_sets")[month_start("date")].bitwiseAND(day_of_month_bit("date")) != 0
        )
        return df.join(broadcast(lookup_df), same_key & is_known, "left_anti")

    all_days_df = masks_df.select(
        "_key", "days", explode(sequence("month", last_day("month"))).alias("_date")
    )
    known_days_df = all_days_df.filter(
        col("days").bitwiseAND(day_of_month_bit("_date")) != 0
    )
    return df.join(known_days_df, same_key & (col("date") == col("_date")), "left_anti")
