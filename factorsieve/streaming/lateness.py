"""Monitor the price stream for replayed, superseded and late bars."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    greatest,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from factorsieve.folders import materialise
from factorsieve.ingest.prices import normalise_bars
from factorsieve.sources.market import MarketData
from factorsieve.sources.schemas import FEED_BARS
from factorsieve.streaming.job import TableJob


class LateBarReport(TableJob):
    """Counts each symbol's rows as ``replayed`` (duplicate), ``first_bars`` (new date) or ``redelivered`` (known date).

    A first bar's lateness is the number of days it lags the latest date already seen for its symbol.
    Each symbol's row also stores the dates seen in ``days``, which grows by at most one entry per calendar day.
    ``seq`` values arrive in order, so only a high-water mark is stored: any row at or below it is a duplicate.
    """

    feed = FEED_BARS
    name = "late_bar_report"
    key = ("symbol",)
    columns = """symbol string, received bigint, replayed bigint, first_bars bigint, redelivered bigint,
        late_bars bigint, max_lateness_days int, days array<date>"""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return normalise_bars(stream_df).select("symbol", "date", "seq")

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        highest_seq_table = self.table("highest_seq", "seq bigint")
        highest_seq = highest_seq_table.read().agg(F.max("seq")).first()[0]
        arrivals_df = materialise(_summarise_arrivals(batch_df, highest_seq))
        merged_df = (
            arrivals_df.join(
                self.output.read(matching=arrivals_df.select("symbol")),
                "symbol",
                "left",
            )
            .fillna(0)
            .withColumn("days", coalesce("days", array()))
            .withColumn("new_days", array_except("days_in_order", "days"))
            .withColumn(
                "lateness", _compute_lateness(col("new_days"), array_max("days"))
            )
        )
        updated_df = merged_df.selectExpr(
            "symbol",
            "received + row_count AS received",
            "replayed + row_count - fresh_count AS replayed",
            "first_bars + size(new_days) AS first_bars",
            "redelivered + fresh_count - size(new_days) AS redelivered",
            "late_bars + lateness.late AS late_bars",
            "greatest(max_lateness_days, lateness.worst) AS max_lateness_days",
            "concat(days, new_days) AS days",
        )
        self.output.upsert(updated_df, label)
        # Advance the high-water mark last, so a retry after a failed upsert does not count the batch as duplicates.
        highest_seq_table.replace(
            arrivals_df.agg(
                coalesce(F.max("fresh_seq"), lit(highest_seq)).alias("seq")
            ),
            label,
        )

    def result(self) -> DataFrame:
        return super().result().drop("days")


def _summarise_arrivals(batch_df: DataFrame, highest_seq: int | None) -> DataFrame:
    """Return each symbol's total and non-duplicate row counts, and the non-duplicates' dates in first-arrival order."""
    new_seq = (
        col("seq")
        if highest_seq is None
        else when(col("seq") > highest_seq, col("seq"))
    )
    first_arrival = when(isnotnull("first_seq"), struct("first_seq", "date"))
    return (
        batch_df.withColumn("seq", new_seq)
        .groupBy("symbol", "date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("seq").alias("fresh_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("fresh_seq"),
        )
        .groupBy("symbol")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("fresh_count").alias("fresh_count"),
            F.max("fresh_seq").alias("fresh_seq"),
            sort_array(collect_list(first_arrival))["date"].alias("days_in_order"),
        )
    )


def _compute_lateness(new_dates: Column, latest_known_date: Column) -> Column:
    """Aggregate dates in arrival order into a late count (``late``) and the maximum delay in days (``worst``)."""

    def build_accumulator(
        latest_date: Column, late_count: Column, max_delay: Column
    ) -> Column:
        return struct(
            latest_date.alias("latest"),
            late_count.alias("late"),
            max_delay.alias("worst"),
        )

    def update_accumulator(acc: Column, bar_date: Column) -> Column:
        delay_days = zeroifnull(datediff(acc.latest, bar_date))
        late_count = acc.late + (delay_days > 0).cast("int")
        return build_accumulator(
            greatest(acc.latest, bar_date), late_count, greatest(acc.worst, delay_days)
        )

    return aggregate(
        new_dates,
        build_accumulator(latest_known_date, lit(0), lit(0)),
        update_accumulator,
    )


def stream_late_bar_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Report replayed, superseded and late bars in the price stream, per symbol."""
    return LateBarReport(MarketData(spark, data_dir), output_dir).run(inbox_dir)
