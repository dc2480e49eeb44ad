"""Streaming jobs that derive events from the quarterly feeds and append each to a table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, min_by, when

from factorsieve.factors.surprise import compute_earnings_surprises
from factorsieve.folders import materialise
from factorsieve.functions.arithmetic import to_percent
from factorsieve.functions.conversion import any_of, finite_or_null
from factorsieve.functions.labels import classify_surprise
from factorsieve.ingest.estimates import parse_earnings
from factorsieve.ingest.statements import is_cell_of
from factorsieve.operators.keyed import get_first_per_key
from factorsieve.sources.market import MarketData
from factorsieve.sources.schemas import FEED_EARNINGS, FEED_STATEMENTS
from factorsieve.streaming.job import TableJob


class EarningsAlerts(TableJob):
    """Bases alerts on each quarter's first complete report, so corrections neither trigger nor retract an alert."""

    feed = FEED_EARNINGS
    name = "earnings_alerts"
    key = ("ticker", "fiscal_quarter")
    columns = "ticker string, sector_name string, fiscal_quarter date, surprise_pct double, outcome string, seq bigint"

    def transform(self, df: DataFrame) -> DataFrame:
        surprises_df = compute_earnings_surprises(parse_earnings(df)).select(
            col("symbol").alias("ticker"),
            "fiscal_quarter",
            to_percent(col("exact_share"), 2).alias("surprise_pct"),
            "seq",
        )
        return get_first_per_key(surprises_df, self.key, "seq")

    def write_batch(self, batch_df: DataFrame, batch_label: str) -> None:
        classified_df = batch_df.filter("surprise_pct IS NOT NULL").withColumn(
            "outcome", classify_surprise(col("surprise_pct"))
        )
        alerts_df = materialise(
            classified_df.filter("outcome IN ('large beat', 'large miss')")
        )
        self.output.append_absent(self.data.listings.label(alerts_df, on="ticker"))


class StatementPairing(TableJob):
    """Buffers a quarter's first finite net income and total equity in one state row until both have arrived.

    A stream-stream join would retain every restatement and emit every combination of them.
    """

    feed = FEED_STATEMENTS
    name = "statement_pairs"
    key = ("symbol", "quarter")
    columns = """symbol string, quarter date, net_income double, total_equity double,
        return_on_equity double, completed_seq bigint"""

    def transform(self, df: DataFrame) -> DataFrame:
        metric_filters = {
            metric: is_cell_of(metric) for metric in ("net_income", "total_equity")
        }
        seq_by_metric = {
            metric: when(condition, col("seq"))
            for metric, condition in metric_filters.items()
        }
        return (
            df.filter("symbol IS NOT NULL AND quarter IS NOT NULL")
            .filter(
                finite_or_null("value").isNotNull() & any_of(metric_filters.values())
            )
            .groupBy(*self.key)
            .agg(
                *[
                    min_by("value", seq).alias(metric)
                    for metric, seq in seq_by_metric.items()
                ],
                greatest(*map(F.min, seq_by_metric.values())).alias("completed_seq"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_label: str) -> None:
        return_on_equity = when(
            col("total_equity") > 0, col("net_income") / col("total_equity")
        )
        self.output.append_absent(
            batch_df.dropna().withColumn("return_on_equity", return_on_equity)
        )


def stream_earnings_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Emit one alert for each large beat or large miss as earnings reports arrive."""
    return EarningsAlerts(MarketData(spark, data_dir), output_dir).run(inbox_dir)


def stream_statement_pairing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Pair income and equity values that arrive separately, and emit a quarter's return on equity once both exist."""
    return StatementPairing(MarketData(spark, data_dir), output_dir).run(inbox_dir)
