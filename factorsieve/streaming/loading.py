"""Streaming jobs that update the market store. Each job uses its folder as the store directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count_if, expr

from factorsieve.conventions import LOAD_DATE
from factorsieve.folders import materialise
from factorsieve.functions.dates import month_start
from factorsieve.ingest.facts import absent_facts, exceeds, symbol_ids
from factorsieve.ingest.prices import (
    normalise_bars,
    deduplicate_bars,
    get_lookback_start,
)
from factorsieve.ingest.profiles import (
    described_securities,
    is_overlong,
    latest_profiles,
    merge_securities,
    normalise_profiles,
)
from factorsieve.operators.keyed import filter_by_keys
from factorsieve.operators.skew import join_salted
from factorsieve.session import run_concurrently
from factorsieve.sources.market import MarketData, MarketStore
from factorsieve.sources.schemas import (
    DAILY_PRICES,
    FEED_BARS,
    FEED_PROFILES,
    SECTORS,
    SECURITIES,
)
from factorsieve.streaming.job import StreamJob


class PriceAppend(StreamJob):
    """Inserts the first valid bar per security and day. The target table is the state, so replays are idempotent.

    Each micro-batch reads stored prices only for the months and securities it contains.
    """

    feed = FEED_BARS

    def __init__(
        self, data: MarketData, folder: str | None = None, load_date: date = LOAD_DATE
    ):
        super().__init__(data, folder)
        self.since = get_lookback_start(load_date)
        self.store = MarketStore.copy_of(data, self.folder, [DAILY_PRICES])
        self.quarantine = self.table("quarantine/overflowing_bars", FEED_BARS.schema)
        self.inserted = self.table(
            "streamed_price_keys", "security_id bigint, date date"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return normalise_bars(df, self.since).withColumn("unfit", exceeds(DAILY_PRICES))

    def write_batch(self, batch_df: DataFrame, batch_label: str) -> None:
        months, overflow_count = batch_df.agg(
            collect_set(month_start("date")), count_if("unfit")
        ).first()
        if not months:
            return
        universe_ids_df = symbol_ids(self.store.securities).join(
            self.data.universe, "symbol", "left_semi"
        )
        ids_df = materialise(
            universe_ids_df.join(
                batch_df.select("symbol").distinct(), "symbol", "left_semi"
            )
        )
        if overflow_count:
            self.quarantine.append(
                join_salted(
                    batch_df.filter("unfit"),
                    ids_df,
                    "symbol",
                    "left_semi",
                    spread="seq",
                ),
                batch_label,
            )
        existing_df = filter_by_keys(
            self.store.prices_in(months), ids_df, "security_id"
        )
        new_df = materialise(
            absent_facts(
                DAILY_PRICES,
                deduplicate_bars(batch_df.filter("NOT unfit")),
                existing_df,
                ids_df,
            )
        )
        if not new_df.isEmpty():
            # Write the keys first: once the rows are stored, a retried batch would no longer see them as new.
            self.inserted.append(new_df, batch_label)
            self.store.table(DAILY_PRICES).append(new_df)

    def result(self) -> DataFrame:
        return self.store.table(DAILY_PRICES).read(matching=self.inserted.read())


class SecurityUpsert(StreamJob):
    """Upserts the latest valid profile for each symbol in the universe and records its ``last_seq``."""

    feed = FEED_PROFILES

    def __init__(self, data: MarketData, folder: str | None = None):
        super().__init__(data, folder)
        self.store = MarketStore.copy_of(data, self.folder, [SECTORS, SECURITIES])
        self.applied = self.table(
            "applied_profiles", "ticker string, last_seq bigint", ["ticker"]
        )
        self.quarantine = self.table(
            "quarantine/overlong_profiles", FEED_PROFILES.schema
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.filter("symbol IS NOT NULL")

    def write_batch(self, batch_df: DataFrame, batch_label: str) -> None:
        overlong_df = join_salted(
            batch_df.filter(is_overlong()),
            self.data.universe,
            "symbol",
            "left_semi",
            spread="seq",
        )
        valid_df = batch_df.filter(~is_overlong())
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(overlong_df, batch_label),
            lambda: self._apply(valid_df),
        )

    def _apply(self, valid_df: DataFrame) -> None:
        latest_df = normalise_profiles(latest_profiles(valid_df, self.data.universe))
        applied_df = self.applied.read(
            matching=latest_df.selectExpr("symbol AS ticker")
        )
        updates_df = materialise(
            latest_df.join(
                applied_df, expr("symbol = ticker AND seq <= last_seq"), "left_anti"
            )
        )
        merge_securities(self.store, updates_df, only_changes=True)
        # Record progress last so that a partially failed batch is reapplied in full.
        self.applied.upsert(
            updates_df.selectExpr("symbol AS ticker", "seq AS last_seq")
        )

    def result(self) -> DataFrame:
        return described_securities(self.store).join(
            self.applied.read(), "ticker", "left"
        )


def stream_price_append(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Append incoming price bars to the store exactly once, including late arrivals, and return the inserted rows.

    A bar that overflows the schema is quarantined. Unlike in a batch load, the symbol's other bars are still loaded.
    """
    return PriceAppend(MarketData(spark, data_dir), store_dir, load_date).run(inbox_dir)


def stream_security_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Upsert a stream of company profiles into the sectors and securities tables."""
    return SecurityUpsert(MarketData(spark, data_dir), store_dir).run(inbox_dir)
