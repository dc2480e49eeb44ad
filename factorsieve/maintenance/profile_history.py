"""Build the SCD Type 2 history of company profiles, which the load loses by overwriting them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, zeroifnull

from factorsieve.folders import new_scratch_path, materialise
from factorsieve.ingest.profiles import PROFILE_COLUMNS, distinct_profiles
from factorsieve.operators.ordering import custom_ranking, rank, with_rankings
from factorsieve.sources.market import MarketData
from factorsieve.sources.schemas import FEED_PROFILES
from factorsieve.sources.table import save


def build_profile_versions(feed: DataFrame) -> DataFrame:
    """Collapse each symbol's consecutive identical profiles into one row, valid from ``from_seq`` until ``to_seq``.

    A symbol can be polled any number of times, so a window partitioned by symbol risks skew. Rows are
    instead numbered slice by slice and matched to their neighbour by a self-join on the adjacent number.
    """
    profile = struct(*PROFILE_COLUMNS).alias("profile")
    deliveries = distinct_profiles(feed).select(
        "symbol", col("seq").alias("from_seq"), profile
    )
    # Number rows in reverse (latest = 1), so a run's length is its starting number minus the next run's.
    reverse_row_number = custom_ranking(
        lambda position: position.size - position.before, "from_seq", within=["symbol"]
    )
    numbered = materialise(with_rankings(deliveries, remaining=reverse_row_number))
    previous_rows = numbered.selectExpr(
        "symbol", "remaining - 1 AS remaining", "profile"
    )
    run_starts = numbered.join(
        previous_rows, ["symbol", "remaining", "profile"], "left_anti"
    )

    versions = with_rankings(run_starts, version=rank("from_seq", within=["symbol"]))
    next_versions = versions.selectExpr(
        "symbol", "version - 1 AS version", "from_seq AS to_seq", "remaining AS later"
    )
    return versions.join(next_versions, ["symbol", "version"], "left").select(
        "symbol",
        col("version").cast("int"),
        "profile.*",
        "from_seq",
        "to_seq",
        isnull("to_seq").alias("is_current"),
        (col("remaining") - zeroifnull("later")).alias("deliveries"),
    )


def security_profile_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each company's name, sector and size tier."""
    versions = build_profile_versions(MarketData(spark, data_dir).read(FEED_PROFILES))
    return save(
        versions,
        f"{output_dir or new_scratch_path(spark, 'history')}/security_profile_history",
    )
