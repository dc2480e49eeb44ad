"""Test helpers for building small market datasets and comparing results."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from factorsieve.operators.day_sets import MAX_BROADCAST_MONTHS
from factorsieve.operators.ordering import SLICE_THRESHOLD_CONF
from factorsieve.operators.skew import ROWS_PER_SALT_CONF
from factorsieve.session import map_concurrently
from factorsieve.sources.schemas import (
    FEEDS,
    STORED_TABLES,
    UNIVERSE,
    WATCHLIST,
    TableSpec,
)
from factorsieve.specs import expand_subqueries

ALL_TABLES = {spec.name: spec for spec in (*STORED_TABLES, UNIVERSE, WATCHLIST, *FEEDS)}
CORPUS_TABLES = ("documents", "benchmark", "pages", "embeddings")
NAN, INF = math.nan, math.inf


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def weekdays(start_date: str, count: int) -> list[date]:
    dates = (day(start_date) + timedelta(offset) for offset in range(count * 2 + 2))
    return [d for d in dates if d.weekday() < 5][:count]


def make_close_rows(security_id: int, dates: Iterable, prices: Iterable) -> list[dict]:
    """Build price rows with only the close and adjusted close prices set."""
    return [
        {
            "security_id": security_id,
            "date": trade_date,
            "close": price,
            "adj_close": price,
        }
        for trade_date, price in zip(dates, prices, strict=True)
    ]


def make_listing_tables(**sector_by_ticker: str | None) -> dict[str, list]:
    """Build the sectors and securities dimension tables for the given tickers, with sequential ids from 1."""
    sector_names = sorted(set(sector_by_ticker.values()) - {None})
    sector_ids = {
        name: sector_id for sector_id, name in enumerate(sector_names, start=1)
    }
    return {
        "sectors": [(sector_id, name) for name, sector_id in sector_ids.items()],
        "securities": [
            (security_id, ticker, f"{ticker} Ltd", sector_ids.get(sector))
            for security_id, (ticker, sector) in enumerate(
                sector_by_ticker.items(), start=1
            )
        ],
    }


def write_table(
    path: Path, spec: TableSpec, table_rows: Iterable[Sequence | dict]
) -> None:
    """Write dict or tuple rows to Parquet. Missing values become null; dates and timestamps may be ISO strings."""
    schema = to_arrow_schema(spec.schema)
    dict_rows = (
        row if isinstance(row, dict) else dict(zip(spec.columns, row))
        for row in table_rows
    )
    typed_rows = [
        {
            name: _coerce_value(value, schema.field(name).type)
            for name, value in row.items()
        }
        for row in dict_rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def write_market(folder: Path, **tables: Iterable) -> str:
    assert tables.keys() <= ALL_TABLES.keys()
    for name, spec in ALL_TABLES.items():
        write_table(folder / f"{name}.parquet", spec, tables.get(name, []))
    return str(folder)


def _coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return (
            day(value) if pa.types.is_date(data_type) else datetime.fromisoformat(value)
        )
    return value


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in order, converting decimals to floats and dates to strings for easy comparison."""

    def normalize(value):
        return (
            float(value)
            if isinstance(value, Decimal)
            else str(value) if isinstance(value, date) else value
        )

    return [
        tuple(normalize(row[column]) for column in columns or df.columns)
        for row in df.collect()
    ]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping a unique key column to one column's value, or to a tuple for multiple columns."""
    records = rows(df, key, *columns)
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else row[1:] for row in records
    }
    assert len(values_by_key) == len(records), f"{key} is not unique"
    return values_by_key


def make_large_scale_session(spark: SparkSession) -> SparkSession:
    """Create a session that forces large-scale plans: sliced ranking, salted joins and no partition coalescing."""
    session = spark.newSession()
    session.conf.set(SLICE_THRESHOLD_CONF, -1)
    session.conf.set(MAX_BROADCAST_MONTHS, -1)
    session.conf.set(ROWS_PER_SALT_CONF, 5)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def run_on_markets(
    spark: SparkSession, job: Callable, folders: Sequence[str]
) -> list[tuple[str, pa.Table]]:
    """Run a job concurrently on several market datasets and return (folder, result) pairs."""
    return map_concurrently(
        spark, lambda folder: (folder, job(spark, folder).toArrow()), folders
    )


def list_files(folder: Path | str) -> set[Path]:
    return set(Path(folder).rglob("*"))


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the market tables and any corpus tables, expanding SQL specifications as subqueries."""
    corpus_tables = [
        name for name in CORPUS_TABLES if Path(folder, f"{name}.parquet").exists()
    ]
    with duckdb.connect() as connection:
        for name in (*ALL_TABLES, *corpus_tables):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(expand_subqueries(sql)).to_arrow_table()


def run_sql_to_pandas(folder: str, sql: str) -> pd.DataFrame:
    return run_sql(folder, sql).to_pandas()


def load_window_returns(folder: str) -> pd.DataFrame:
    """Load returns in the correlation window, with one row per security (sorted by id) and one column per date."""
    returns = run_sql_to_pandas(folder, "FROM {{correlation/window_returns}}")
    return returns.pivot(index="security_id", columns="date", values="daily_return")


def assert_same_table(actual: pa.Table, expected: pa.Table, context: str = "") -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert (
        schemas[0] == schemas[1]
    ), f"{context}: columns {schemas[0]} are not {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{context}: {actual.num_rows} rows, not {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name] != expected[name]:
            for i, (actual_value, expected_value) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _close(
                    actual_value, expected_value
                ), f"{context}: {name} is not {expected_value} in {actual.slice(i, 1).to_pylist()}"


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
