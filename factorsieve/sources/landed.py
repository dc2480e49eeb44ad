"""Read vendor feed files from a landing directory."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnan,
    isnotnull,
    isnull,
    lit,
)
from pyspark.sql.types import StringType, StructField, StructType

from factorsieve.folders import Folder, materialise
from factorsieve.functions.conversion import finite_or_null
from factorsieve.operators.reshape import union_all
from factorsieve.session import map_concurrently, create_local_df
from factorsieve.sources.market import MarketData
from factorsieve.sources.schemas import FEED_BARS, FEEDS, UNIVERSE, WATCHLIST, TableSpec
from factorsieve.sources.table import save

# Maps feed column names to their names in the landed files, where the two differ.
LANDED_COLUMN_NAMES = {"long_name": "longName", "market_cap": "marketCap"}

_RAW_RECORD_COLUMN = "raw_record"
_READ_OPTIONS = {
    "csv": {
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        # Use a null marker that never occurs, so that quoted empty strings are not read as null.
        "nullValue": "\0",
        # Accept the Python and C spellings. Java's NaN and Infinity are always parsed.
        "nanValue": "nan",
        "positiveInf": "inf",
        "negativeInf": "-inf",
    },
    "json": {},
    "parquet": {},
}


class LandedFeed(NamedTuple):
    """A feed split into ``good`` and ``malformed`` rows. The latter keep ``raw_record`` and any parsed fields."""

    good: DataFrame
    malformed: DataFrame


def _force_full_parse(df: DataFrame) -> DataFrame:
    """Observe a count of every column to prevent predicate pushdown and column pruning in the parser."""
    return df.observe(
        f"landed_{uuid.uuid4().hex}", *[count(name).alias(name) for name in df.columns]
    )


def read_landed(
    spark: SparkSession,
    feed: TableSpec,
    path: str,
    file_format: str,
    quarantine_dir: str,
    line_breaks: bool = True,
    keep_copy: bool = True,
) -> LandedFeed:
    """Read CSV with headers, JSON Lines or Parquet using the feed's declared schema.

    JSON records may have missing or extra keys. A record with a type mismatch or no ``seq`` is
    malformed and is written to the table at ``quarantine_dir``. ``line_breaks`` enables multiline
    CSV parsing, which needs one task per file. Without it, large files are split across tasks.

    With ``keep_copy``, text formats are parsed once and materialised in scratch space. Otherwise only
    malformed records are written, and every action on the valid rows reparses the source files, so
    they must remain in place.
    """
    if file_format not in _READ_OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {list(_READ_OPTIONS)}"
        )
    fields = [
        StructField(LANDED_COLUMN_NAMES.get(field.name, field.name), field.dataType)
        for field in feed.schema
    ]
    parsed_df = (
        spark.read.schema(
            StructType([*fields, StructField(_RAW_RECORD_COLUMN, StringType())])
        )
        .options(
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=_RAW_RECORD_COLUMN,
            **_READ_OPTIONS[file_format],
        )
        .option("multiLine", line_breaks and file_format == "csv")
        .load(path, format=file_format)
        .toDF(*feed.columns, _RAW_RECORD_COLUMN)
    )
    if file_format != "parquet":
        # Spark validates only the fields that a query reads. Both branches force it to parse every field.
        parsed_df = (
            materialise(parsed_df) if keep_copy else _force_full_parse(parsed_df)
        )
    is_valid = isnull(_RAW_RECORD_COLUMN) & isnotnull("seq")
    return LandedFeed(
        parsed_df.filter(is_valid).drop(_RAW_RECORD_COLUMN),
        save(parsed_df.filter(~is_valid), quarantine_dir),
    )


def summarise_landed_bars(bars: LandedFeed) -> DataFrame:
    """Count valid and malformed bars per symbol, with the time range and close statistics of the valid bars."""
    all_bars_df = union_all(
        [bars.good.withColumn("good", lit(True)), bars.malformed.select("symbol")]
    )
    return all_bars_df.groupBy(coalesce("symbol", lit("(none)")).alias("symbol")).agg(
        count("good").alias("good_rows"),
        count_if(isnull("good")).alias("malformed_rows"),
        count_if(col("good") & isnull("close")).alias("null_close_rows"),
        count_if(isnan("close")).alias("nan_close_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(finite_or_null("close")).alias("max_close"),
    )


def import_landed_feeds(
    spark: SparkSession, data_dir: str, landing_dir: str, file_format: str = "json"
) -> DataFrame:
    """Replace the feed tables with a vendor's landed files and return row counts per table.

    Each feed is read from ``<landing_dir>/<feed name>``, and its malformed records are quarantined in
    ``<data_dir>/malformed/<feed name>``. A ``universe`` or ``watchlist`` in the landing directory, as
    text with one symbol per line, replaces the corresponding table.
    """
    market_data = MarketData(spark, data_dir)
    symbol_list_specs = [
        spec
        for spec in (UNIVERSE, WATCHLIST)
        if Folder(spark, landing_dir).holds(spec.name)
    ]

    def import_table(spec: TableSpec) -> tuple[str, int, int]:
        path = f"{landing_dir}/{spec.name}"
        if spec in symbol_list_specs:
            valid_df = spark.read.text(path).toDF("symbol").filter("symbol != ''")
            malformed_count = 0
        else:
            # Bars are by far the largest feed and have no free text, so skip multiline parsing for them.
            quarantine_dir = f"{market_data.folder}/malformed/{spec.name}"
            line_breaks = spec is not FEED_BARS
            valid_df, malformed_df = read_landed(
                spark,
                spec,
                path,
                file_format,
                quarantine_dir,
                line_breaks,
                keep_copy=False,
            )
            malformed_count = malformed_df.count()
        return (
            spec.name,
            market_data.table(spec).replace(valid_df).count(),
            malformed_count,
        )

    counts = map_concurrently(spark, import_table, [*symbol_list_specs, *FEEDS])
    return create_local_df(
        spark, counts, "table_name string, good_rows bigint, malformed_rows bigint"
    )
