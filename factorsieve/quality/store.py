"""Data quality rules and violation reporting for stored tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnull,
    lag,
    last,
    lit,
    row_number,
    when,
)

from factorsieve.factors.windows import security_window
from factorsieve.folders import new_scratch_path
from factorsieve.functions.arithmetic import ratio
from factorsieve.functions.labels import MARKET_CAP_TIERS
from factorsieve.operators.reshape import union_all
from factorsieve.operators.rules import broken_rules
from factorsieve.sources.market import MarketData
from factorsieve.sources.schemas import (
    ANALYST_ESTIMATES,
    DAILY_PRICES,
    FUNDAMENTALS,
    SECURITIES,
    TableSpec,
)
from factorsieve.sources.table import save

# A day-over-day price ratio at or beyond these thresholds likely indicates a stock split or a data error.
JUMP_DOWN, JUMP_UP = 0.6, 1.5


class Audit(NamedTuple):
    """A table's rows, enriched with the columns its rules need, and the violation condition for each rule."""

    table: TableSpec
    rows: DataFrame
    rules: Mapping[str, Column]

    def violations(self) -> DataFrame:
        """Return the key of each invalid row, once per ``rule`` it violates."""
        return broken_rules(
            self.rows,
            self.rules,
            keep=[lit(self.table.name).alias("table_name"), *self.table.key],
        )


def _with_match_flag(
    df: DataFrame, lookup_df: DataFrame, join_key: str, flag_column: str
) -> DataFrame:
    return df.join(
        lookup_df.select(join_key, lit(True).alias(flag_column)).distinct(),
        join_key,
        "left",
    ).fillna({flag_column: False})


def audit_securities(
    securities: DataFrame, sectors: DataFrame, prices: DataFrame
) -> Audit:
    """Build an audit checking that each security has a unique ticker, a known sector, a valid tier and price rows."""
    df = securities.withColumn(
        "copy", row_number().over(Window.partitionBy("ticker").orderBy("security_id"))
    )
    df = _with_match_flag(
        _with_match_flag(df, sectors, "sector_id", "known_sector"),
        prices,
        "security_id",
        "priced",
    )
    rules = {
        "repeated_key": expr("copy > 1"),
        "orphan": expr("sector_id IS NOT NULL AND NOT known_sector"),
        "no_sector": isnull("sector_id"),
        "bad_tier": ~col("market_cap_tier").isin(*MARKET_CAP_TIERS),
        "no_prices": expr("NOT priced"),
    }
    return Audit(SECURITIES, df, rules)


def audit_facts(
    table: TableSpec, facts: DataFrame, securities: DataFrame, **extra_rules: Column
) -> Audit:
    """Build a fact table audit checking key uniqueness, the ``security_id`` foreign key and any ``extra_rules``."""
    date_column = table.key[1]
    df = facts.withColumn(
        "repeated",
        col(date_column) == lag(date_column).over(security_window(date_column)),
    )
    df = _with_match_flag(df, securities, "security_id", "known_security")
    return Audit(
        table,
        df,
        {
            "repeated_key": col("repeated"),
            "orphan": expr("NOT known_security"),
            **extra_rules,
        },
    )


def audit_prices(prices: DataFrame, securities: DataFrame) -> Audit:
    """Build an audit that flags missing or non-positive prices, a high below the low, and price jumps."""
    # Evaluate row-level rules first, so the shuffle carries two flags instead of four price columns.
    flagged_prices = prices.selectExpr(
        "security_id",
        "date",
        "adj_close",
        "least(open, high, low, close, adj_close) <= 0 AS non_positive",
        "high < low AS inverted",
    )
    positive_price = when(col("adj_close") > 0, col("adj_close"))
    prev_price = last(positive_price, ignorenulls=True).over(
        security_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    price_ratio = col("move")
    return audit_facts(
        DAILY_PRICES,
        flagged_prices.withColumn("move", ratio(positive_price, prev_price)),
        securities,
        missing_price=isnull("adj_close"),
        non_positive_price=col("non_positive"),
        high_below_low=col("inverted"),
        jump=(price_ratio <= JUMP_DOWN) | (price_ratio >= JUMP_UP),
    )


def audit_store_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the keys of invalid, incomplete or implausible stored rows, and return counts by rule."""
    data = MarketData(spark, data_dir)
    securities = data.securities
    audits = [
        audit_securities(securities, data.sectors, data.prices),
        audit_prices(data.prices, securities),
        audit_facts(
            FUNDAMENTALS, data.fundamentals, securities, missing_eps=isnull("eps")
        ),
        audit_facts(
            ANALYST_ESTIMATES,
            data.estimates,
            securities,
            incomplete=isnull("eps_estimate") | isnull("eps_actual"),
        ),
    ]
    violations = save(
        union_all(audit.violations() for audit in audits),
        f"{output_dir or new_scratch_path(spark, 'quality')}/store_violations",
    )
    checked_rules = union_all(
        spark.range(1).select(
            lit(table.name).alias("table_name"), explode(lit(list(rules))).alias("rule")
        )
        for table, _, rules in audits
    )
    violation_counts = violations.groupBy("table_name", "rule").agg(
        count("*").alias("violations")
    )
    return checked_rules.join(violation_counts, ["table_name", "rule"], "left").fillna(
        0
    )
