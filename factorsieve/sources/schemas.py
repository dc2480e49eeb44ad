"""Schemas and keys for every stored table, symbol list and feed."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(12, 4)
PER_SHARE = DecimalType(10, 4)
MONEY = DecimalType(18, 2)

# Maximum length of each string column in the store, in code points.
MAX_LENGTH = {
    "ticker": 10,
    "company_name": 100,
    "sector_name": 50,
    "industry": 100,
    "market_cap_tier": 10,
}


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, key columns and schema."""

    name: str
    key: tuple[str, ...]
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def type_of(self, column: str) -> DataType:
        return self.schema[column].dataType


def _build_table_spec(name: str, key: list[str], **columns: DataType) -> TableSpec:
    return TableSpec(
        name,
        tuple(key),
        StructType([StructField(*column) for column in columns.items()]),
    )


SECTORS = _build_table_spec(
    "sectors",
    ["sector_id"],
    sector_id=LongType(),
    sector_name=StringType(),
    industry=StringType(),
)
SECURITIES = _build_table_spec(
    "securities",
    ["security_id"],
    security_id=LongType(),
    ticker=StringType(),
    company_name=StringType(),
    sector_id=LongType(),
    market_cap_tier=StringType(),
)
DAILY_PRICES = _build_table_spec(
    "daily_prices",
    ["security_id", "date"],
    security_id=LongType(),
    date=DateType(),
    open=PRICE,
    high=PRICE,
    low=PRICE,
    close=PRICE,
    volume=LongType(),
    adj_close=PRICE,
)
FUNDAMENTALS = _build_table_spec(
    "fundamentals",
    ["security_id", "fiscal_quarter"],
    security_id=LongType(),
    fiscal_quarter=DateType(),
    revenue=MONEY,
    net_income=MONEY,
    total_assets=MONEY,
    total_equity=MONEY,
    shares_outstanding=LongType(),
    eps=PER_SHARE,
    book_value_per_share=PER_SHARE,
)
ANALYST_ESTIMATES = _build_table_spec(
    "analyst_estimates",
    ["security_id", "fiscal_quarter"],
    security_id=LongType(),
    fiscal_quarter=DateType(),
    eps_estimate=PER_SHARE,
    eps_actual=PER_SHARE,
)

UNIVERSE = _build_table_spec("universe", ["symbol"], symbol=StringType())
WATCHLIST = _build_table_spec("watchlist", ["symbol"], symbol=StringType())

# In a feed, ``seq`` is the arrival sequence number. Rows with the same ``seq`` are duplicates.
FEED_PROFILES = _build_table_spec(
    "feed_profiles",
    ["seq"],
    symbol=StringType(),
    long_name=StringType(),
    sector=StringType(),
    market_cap=DoubleType(),
    seq=LongType(),
)
FEED_BARS = _build_table_spec(
    "feed_bars",
    ["seq"],
    symbol=StringType(),
    ts=TimestampNTZType(),
    open=DoubleType(),
    high=DoubleType(),
    low=DoubleType(),
    close=DoubleType(),
    volume=DoubleType(),
    seq=LongType(),
)
FEED_STATEMENTS = _build_table_spec(
    "feed_statements",
    ["seq"],
    symbol=StringType(),
    statement=StringType(),
    item=StringType(),
    quarter=DateType(),
    value=DoubleType(),
    seq=LongType(),
)
FEED_EARNINGS = _build_table_spec(
    "feed_earnings",
    ["seq"],
    symbol=StringType(),
    quarter=StringType(),
    eps_estimate=StringType(),
    eps_actual=StringType(),
    seq=LongType(),
)

FACT_TABLES = (DAILY_PRICES, FUNDAMENTALS, ANALYST_ESTIMATES)
STORED_TABLES = (SECTORS, SECURITIES, *FACT_TABLES)
FEEDS = (FEED_PROFILES, FEED_BARS, FEED_STATEMENTS, FEED_EARNINGS)

# Constraints on stored tables in addition to the primary key: NOT NULL, UNIQUE and foreign key.
REQUIRED_COLUMNS = {SECTORS: ("sector_name",), SECURITIES: ("ticker", "company_name")}
UNIQUE_NAME_COLUMN = {SECTORS: "sector_name", SECURITIES: "ticker"}
PARENT_TABLE = {SECURITIES: SECTORS, **dict.fromkeys(FACT_TABLES, SECURITIES)}
