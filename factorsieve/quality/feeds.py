"""Profiling and validation of incoming feeds before they are loaded."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    date_format,
    explode,
    expr,
    isnull,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    zeroifnull,
)

from factorsieve.conventions import LOAD_DATE
from factorsieve.folders import new_scratch_path, materialise
from factorsieve.functions.conversion import BIGINT_LIMIT, any_of, nan_to_null
from factorsieve.functions.dates import day_of_month_bit, month_start
from factorsieve.ingest.facts import symbol_ids
from factorsieve.ingest.prices import normalise_bars, get_lookback_start
from factorsieve.ingest.profiles import is_overlong, length_faults
from factorsieve.operators.reshape import count_rows_by_key, union_all
from factorsieve.operators.rules import broken_rules
from factorsieve.sources.market import MarketData
from factorsieve.sources.schemas import (
    FEED_BARS,
    FEED_EARNINGS,
    FEED_PROFILES,
    FEED_STATEMENTS,
    PRICE,
    TableSpec,
)
from factorsieve.sources.table import save

# Natural key of each feed, as SQL expressions.
_FACT_KEYS = {
    FEED_PROFILES: ("symbol",),
    FEED_BARS: ("symbol", "to_date(ts)"),
    FEED_STATEMENTS: ("symbol", "statement", "item", "quarter"),
    FEED_EARNINGS: ("symbol", "quarter"),
}
_ROW_COUNT_COLUMNS = {
    FEED_PROFILES: "profile_rows",
    FEED_BARS: "bar_rows",
    FEED_STATEMENTS: "statement_rows",
    FEED_EARNINGS: "earnings_rows",
}
# Sketches keep 2 ** 14 hashes, for a standard error below 1%. Smaller sets are counted exactly.
_SKETCH_BITS = 14


def _build_row_rules(feed: TableSpec) -> dict[str, Column]:
    rules = {
        "null_key": any_of(isnull(expr(key_expr)) for key_expr in _FACT_KEYS[feed]),
        "too_long": (
            is_overlong() if feed is FEED_PROFILES else length_faults()["ticker_length"]
        ),
    }
    if feed is FEED_BARS:
        limits = dict.fromkeys(
            ("open", "high", "low", "close"), 10.0 ** (PRICE.precision - PRICE.scale)
        )
        limits["volume"] = BIGINT_LIMIT
        rules["out_of_range"] = any_of(
            F.abs(nan_to_null(column)) >= limit for column, limit in limits.items()
        )
    return rules


def find_feed_violations(
    df: DataFrame, feed: TableSpec, securities: DataFrame
) -> DataFrame:
    """Return the ``feed``, ``seq`` and ``rule`` of each violation; ``copies`` counts the rows it represents.

    The first scan finds keys that are duplicated or have an unknown ticker, and the second validates every
    row. Joining on the full key avoids skew by distributing a heavily polled symbol's rows by date.
    """
    key_columns = {
        f"part{index}": expr(key_expr)
        for index, key_expr in enumerate(_FACT_KEYS[feed])
    }
    keyed_df = df.withColumns(key_columns)
    join_key = struct(*key_columns).alias("key")
    rules = _build_row_rules(feed)
    tickers = securities.select("ticker").distinct()
    flagged_keys = materialise(
        keyed_df.groupBy(*key_columns)
        .agg(F.min("seq").alias("first_seq"), (count("*") > 1).alias("repeated"))
        .join(tickers, col("part0") == col("ticker"), "left")
        .withColumn("stranger", expr("part0 IS NOT NULL AND ticker IS NULL"))
        .filter("repeated OR stranger")
        .select(join_key, "first_seq", "repeated", "stranger")
    )
    rules |= {
        "unknown_ticker": col("stranger"),
        "repeated_key": col("repeated") & ~rules["null_key"],
    }
    has_first_occurrence = F.max(expr("int(rule = 'repeated_key' AND seq = first_seq)"))
    return (
        broken_rules(
            keyed_df.select("*", join_key).join(flagged_keys, "key", "left"),
            rules,
            keep=["seq", "first_seq"],
        )
        .groupBy(lit(feed.name).alias("feed"), "seq", "rule")
        .agg((count("*") - has_first_occurrence).alias("copies"))
        .filter("copies > 0")
    )


def reconcile_symbols(
    universe: DataFrame,
    securities: DataFrame,
    feeds: Mapping[TableSpec, DataFrame],
    load_date: date,
) -> DataFrame:
    """Return one row per symbol in any source, with where it appears and its number of lookback days with bars."""
    feeds_by_count_column = {
        column: feeds[feed] for feed, column in _ROW_COUNT_COLUMNS.items()
    }
    bar_coverage = (
        normalise_bars(feeds[FEED_BARS], get_lookback_start(load_date))
        .groupBy("symbol", month_start("date"))
        .agg(
            bit_count(bit_or(day_of_month_bit("date"))).alias("days"),
            F.max("date").alias("last"),
        )
        .groupBy("symbol")
        .agg(F.sum("days").alias("lookback_days"), F.max("last").alias("last_bar_date"))
    )
    return (
        count_rows_by_key(
            {
                "listed": universe,
                "stored": symbol_ids(securities),
                **feeds_by_count_column,
            },
            "symbol",
        )
        .filter("symbol IS NOT NULL")
        .withColumns({flag: col(flag) > 0 for flag in ("listed", "stored")})
        .join(bar_coverage, "symbol", "left")
        .fillna({"lookback_days": 0})
    )


def estimate_cardinality(bars: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and symbol-days, per month and overall (period 'all').

    Monthly sketches are merged for the total, so the feed is read once. A theta sketch depends only
    on the set of values, so duplicates and row order do not affect the estimates.
    """
    sketch_inputs = {
        "symbols": xxhash64("symbol"),
        "symbol_days": xxhash64("symbol", "date"),
    }
    monthly_sketches = (
        normalise_bars(bars)
        .groupBy(month_start("date").alias("month"))
        .agg(
            count("*").alias("row_count"),
            *[
                theta_sketch_agg(value, _SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ],
        )
    )
    merged_sketches = monthly_sketches.agg(
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *[theta_union_agg(name, _SKETCH_BITS).alias(name) for name in sketch_inputs],
    )
    return union_all([monthly_sketches, merged_sketches]).select(
        coalesce(date_format("month", "yyyy-MM"), lit("all")).alias("period"),
        "row_count",
        *[theta_sketch_estimate(name).alias(name) for name in sketch_inputs],
    )


def check_feed_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed rows that violate a key, ticker, length or range constraint, and return counts by rule."""
    data = MarketData(spark, data_dir)
    feeds, securities = data.feeds, data.securities
    violations = save(
        union_all(
            find_feed_violations(df, feed, securities) for feed, df in feeds.items()
        ),
        f"{output_dir or new_scratch_path(spark, 'quality')}/feed_violations",
    )
    checked_counts = union_all(
        df.agg(count("*").alias("checked_rows")).select(
            lit(feed.name).alias("feed"),
            explode(
                lit([*_build_row_rules(feed), "unknown_ticker", "repeated_key"])
            ).alias("rule"),
            "checked_rows",
        )
        for feed, df in feeds.items()
    )
    violation_counts = violations.groupBy("feed", "rule").agg(
        F.sum("copies").alias("violations")
    )
    return checked_counts.join(violation_counts, ["feed", "rule"], "left").fillna(0)


def universe_coverage(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Reconcile the universe, the store and the feeds: which symbols are listed, stored and delivered."""
    data = MarketData(spark, data_dir)
    return reconcile_symbols(data.universe, data.securities, data.feeds, load_date)


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and daily bars in the bars feed, per month and overall."""
    return estimate_cardinality(MarketData(spark, data_dir).read(FEED_BARS))
