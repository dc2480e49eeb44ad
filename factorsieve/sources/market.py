"""Read market data from a directory and manage a store of the five market tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    last_day,
    lit,
    when,
    year,
    zeroifnull,
)

from factorsieve.folders import Folder, new_scratch_path
from factorsieve.operators.keyed import get_last_per_key
from factorsieve.operators.reshape import union_all
from factorsieve.session import map_concurrently, create_local_df
from factorsieve.sources import schemas
from factorsieve.sources.schemas import STORED_TABLES, TableSpec
from factorsieve.sources.summary import MaterialisedSummary
from factorsieve.sources.table import Table

# Maximum number of write directories scanned to read a stored table, however many writes it has received.
_MAX_WRITES = 32


class TableSource(Protocol):
    """A source that reads tables by ``TableSpec``, such as a directory or a database."""

    spark: SparkSession

    def read(self, spec: TableSpec) -> DataFrame: ...


class Listings(NamedTuple):
    """The security and sector dimension tables, used to enrich rows."""

    securities: DataFrame
    sectors: DataFrame

    def label(self, df: DataFrame, on: str = "security_id") -> DataFrame:
        """Add the security columns and ``sector_name``, dropping rows whose security has no sector.

        The dimensions are joined one at a time because Spark knows the size of each. If they were
        joined to each other first, it would greatly overestimate the result and broadcast ``df`` instead.
        """
        return df.join(self.securities, on).join(
            self.sectors.select("sector_id", "sector_name"), "sector_id"
        )


class MarketData:
    """Reads the tables in a directory on demand, using their declared schemas.

    A table is either plain Parquet at ``<folder>/<name>.parquet`` or was written by a
    ``MarketStore`` to ``<folder>/<name>``, so every job can run on either an export or a store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, spec: TableSpec) -> Table:
        partition_exprs = (
            {"year": year("date")} if spec is schemas.DAILY_PRICES else None
        )
        return Table(
            self.spark,
            f"{self.folder}/{spec.name}",
            spec.schema,
            spec.key,
            partition_exprs,
            _MAX_WRITES,
        )

    def holds(self, spec: TableSpec) -> bool:
        return (
            Folder(self.spark, self.folder).holds(f"{spec.name}.parquet")
            or self.table(spec).exists()
        )

    def read(self, spec: TableSpec, folders: Column | None = None) -> DataFrame:
        """Read a table. ``folders`` is a best-effort partition filter, so non-matching rows may be returned."""
        table = self.table(spec)
        if table.exists():
            return table.read(folders=folders)
        if not self.holds(spec):
            raise FileNotFoundError(f"{self.folder} has no table {spec.name}")
        return self.spark.read.schema(spec.schema).parquet(f"{table.path}.parquet")

    @property
    def sectors(self) -> DataFrame:
        return self.read(schemas.SECTORS)

    @property
    def securities(self) -> DataFrame:
        return self.read(schemas.SECURITIES)

    @property
    def listings(self) -> Listings:
        return Listings(self.securities, self.sectors)

    @property
    def prices(self) -> DataFrame:
        return self.read(schemas.DAILY_PRICES)

    def prices_since(self, start_date: date) -> DataFrame:
        """Return prices on or after ``start_date``. In a store, partitions for earlier years are pruned."""
        return self.read(schemas.DAILY_PRICES, col("year") >= start_date.year).filter(
            col("date") >= start_date
        )

    def prices_in(self, months: Sequence[date]) -> DataFrame:
        """Return prices for the given months, each identified by its first day."""
        in_month = reduce(
            or_, [col("date").between(month, last_day(lit(month))) for month in months]
        )
        return self.read(
            schemas.DAILY_PRICES, col("year").isin([month.year for month in months])
        ).filter(in_month)

    @property
    def fundamentals(self) -> DataFrame:
        return self.read(schemas.FUNDAMENTALS)

    @property
    def estimates(self) -> DataFrame:
        return self.read(schemas.ANALYST_ESTIMATES)

    @property
    def universe(self) -> DataFrame:
        return self.read(schemas.UNIVERSE)

    @property
    def feeds(self) -> dict[TableSpec, DataFrame]:
        return {feed: self.read(feed) for feed in schemas.FEEDS}

    def watched(self, watchlist: Sequence[str] | None = None) -> DataFrame:
        """Return the securities on a watchlist (default: the stored one), ignoring duplicate and unknown symbols."""
        if watchlist is not None:
            return self.securities.filter(col("ticker").isin(*watchlist))
        return self.securities.join(
            self.read(schemas.WATCHLIST).toDF("ticker"), "ticker", "left_semi"
        )


class MarketStore(MarketData):
    """Writable market tables for the load and maintenance jobs, in a new scratch directory by default.

    A table missing from the store is read from ``source``, or is empty if there is no source.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        source: TableSource | None = None,
    ):
        super().__init__(spark, folder or new_scratch_path(spark, "store"))
        self._source = source

    @classmethod
    def copy_of(
        cls,
        source: TableSource,
        folder: str | None = None,
        tables: Sequence[TableSpec] = STORED_TABLES,
    ) -> MarketStore:
        """Return a store containing the given tables, copying any missing ones from ``source``."""
        return cls(source.spark, folder, source).set_up(tables)

    def set_up(self, tables: Sequence[TableSpec] = STORED_TABLES) -> MarketStore:
        """Initialise any of the given tables that are missing, leaving existing tables unchanged."""
        missing_specs = [spec for spec in tables if not self.table(spec).exists()]
        map_concurrently(
            self.spark,
            lambda spec: self.table(spec).replace(self.read(spec)),
            missing_specs,
        )
        return self

    def read(self, spec: TableSpec, folders: Column | None = None) -> DataFrame:
        table = self.table(spec)
        return (
            table.read(folders=folders)
            if self._source is None or table.exists()
            else self._source.read(spec)
        )

    @property
    def latest_prices(self) -> MaterialisedSummary:
        """Summary of each security's latest ``date`` and ``adj_close`` that avoids scanning the full history."""
        return MaterialisedSummary(
            self.table(schemas.DAILY_PRICES),
            Table(self.spark, f"{self.folder}/latest_prices"),
            lambda df: get_last_per_key(
                df.select("security_id", "date", "adj_close"), ["security_id"], "date"
            ),
        )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its ordinal position and exact row, null and distinct counts."""
    # Multiple distinct counts in one aggregate would expand every row once per count, so scan columns separately.
    return union_all(
        df.groupBy(col(column).alias("value"))
        .count()
        .agg(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            zeroifnull(F.sum("count")).alias("row_count"),
            zeroifnull(F.sum(when(isnull("value"), col("count")))).alias("null_count"),
            count("value").alias("distinct_count"),
        )
        for ordinal, column in enumerate(df.columns, start=1)
    )


def create_market_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Copy the five market tables into a typed store and profile every stored column.

    Tables already in the store are left unchanged, so the job is idempotent.
    """
    store = MarketStore.copy_of(MarketData(spark, data_dir), store_dir)
    return union_all(
        profile_columns(store.read(spec), spec.name) for spec in STORED_TABLES
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each stored table into a single snapshot and return the superseded directories.

    Nothing is deleted. Remove the returned directories once no running query can still be reading them.
    """
    tables = [MarketStore(spark, data_dir).table(spec) for spec in STORED_TABLES]
    map_concurrently(spark, Table.compact, tables)
    superseded = [
        (folder,) for table in tables for folder in table.superseded_folders()
    ]
    return create_local_df(spark, superseded, "superseded_folder string")
