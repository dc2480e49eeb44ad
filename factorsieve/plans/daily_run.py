"""Daily pipeline that loads the raw feeds and computes the composite ranking."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factorsieve.conventions import LOAD_DATE
from factorsieve.ingest.delivery import quarantine_rejected
from factorsieve.plans.load import load_delivery, open_store_and_delivery
from factorsieve.screens.composite import composite_score
from factorsieve.session import run_concurrently
from factorsieve.sources.market import MarketData
from factorsieve.sources.table import Table


def compare_rankings(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Add each ticker's previous rank to the current ranking. ``rank_change`` is positive if the rank improved."""
    return (
        current_df.drop("company_name", "momentum_rank", "value_rank", "earnings_rank")
        .join(
            previous_df.select("ticker", col("composite_rank").alias("previous_rank")),
            "ticker",
            "left",
        )
        .withColumn("rank_change", col("previous_rank") - col("composite_rank"))
    )


def feeds_to_composite_ranking(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Load the feeds, rank the updated store, and return the change in each security's composite rank.

    Rows with rejected symbols are stored under ``quarantine/<load date>`` and both rankings under
    ``rankings/<load date>``. The previous ranking is written before the load starts, so a repeated
    or resumed run still compares against the pre-load snapshot.
    """
    store, delivery = open_store_and_delivery(
        MarketData(spark, data_dir), store_dir, load_date
    )
    baseline_table = Table(spark, f"{store.folder}/rankings/{load_date}/before_load")
    if not baseline_table.exists():
        baseline_table.replace(composite_score(spark, store.folder))

    quarantine_dir = f"{store.folder}/quarantine/{load_date}"
    run_concurrently(
        spark,
        lambda: load_delivery(delivery, store),
        lambda: quarantine_rejected(delivery, quarantine_dir),
    )

    sort_cols = ["composite_rank", "ticker"]
    changes_df = compare_rankings(
        composite_score(spark, store.folder), baseline_table.read()
    ).orderBy(sort_cols)
    return (
        Table(spark, f"{store.folder}/rankings/{load_date}/after_load")
        .replace_if_changed(changes_df)
        .orderBy(sort_cols)
    )
