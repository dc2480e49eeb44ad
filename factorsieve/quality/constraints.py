"""Unique, not-null and length constraint checks for stored tables, since Parquet does not enforce them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnull, length, lit, struct

from factorsieve.folders import new_scratch_path, materialise
from factorsieve.operators.reshape import union_all
from factorsieve.operators.rules import broken_rules
from factorsieve.session import map_concurrently
from factorsieve.sources.market import MarketData
from factorsieve.sources.schemas import (
    MAX_LENGTH,
    REQUIRED_COLUMNS,
    SECTORS,
    SECURITIES,
    STORED_TABLES,
    TableSpec,
)
from factorsieve.sources.table import save

# Duplicate tickers and fact keys are checked by the store audit instead.
_UNIQUE_COLUMNS = {SECTORS: ("sector_id", "sector_name"), SECURITIES: ("security_id",)}


def list_constraints(table: TableSpec) -> list[tuple[str, str]]:
    """Return the table's constraints as ``(column, rule)`` pairs."""
    return [
        *[(column, "unique") for column in _UNIQUE_COLUMNS.get(table, ())],
        *[
            (column, "not_null")
            for column in (*table.key, *REQUIRED_COLUMNS.get(table, ()))
        ],
        *[(column, "max_length") for column in table.columns if column in MAX_LENGTH],
    ]


def find_constraint_violations(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return violating rows per ``column_name`` and ``rule``; ``copies`` counts the identical rows each represents."""
    conditions = {
        f"{column} {rule}": (
            isnull(column)
            if rule == "not_null"
            else length(column) > MAX_LENGTH[column]
        )
        for column, rule in list_constraints(table)
        if rule != "unique"
    }
    row_violations = broken_rules(df, conditions, keep=table.columns).selectExpr(
        *table.columns,
        "split_part(rule, ' ', 1) AS column_name",
        "split_part(rule, ' ', 2) AS rule",
        "1L AS copies",
    )
    duplicates = [
        _find_duplicate_rows(df, column) for column in _UNIQUE_COLUMNS.get(table, ())
    ]
    return union_all([row_violations, *duplicates]).withColumn(
        "table_name", lit(table.name)
    )


def _find_duplicate_rows(df: DataFrame, column: str) -> DataFrame:
    """Return rows with a duplicate value in ``column``, excluding the first of each group ordered by all columns."""
    row_struct = struct(*df.columns)
    value_counts = df.groupBy(column).agg(
        F.min(row_struct).alias("first"), count("*").alias("uses")
    )
    return (
        df.join(materialise(value_counts.filter("uses > 1")), column)
        .groupBy(*df.columns)
        .agg(
            (count("*") - F.max(row_struct.eqNullSafe(col("first")).cast("int"))).alias(
                "copies"
            )
        )
        .filter("copies > 0")
        .withColumns({"column_name": lit(column), "rule": lit("unique")})
    )


def _count_checked_rows(df: DataFrame, table: TableSpec) -> DataFrame:
    constraint_stats = [
        struct(
            lit(table.name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            count("*").alias("checked_rows"),
            (
                F.max(length(column)) if rule == "max_length" else lit(None).cast("int")
            ).alias("longest"),
        )
        for column, rule in list_constraints(table)
    ]
    return df.agg(array(*constraint_stats).alias("entries")).select(inline("entries"))


def check_store_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored rows that violate a unique, not-null or length constraint, and return violation counts.

    Run this on externally produced stores: a single duplicate id would cause join fan-out in every screen.
    """
    data, output_dir = MarketData(spark, data_dir), output_dir or new_scratch_path(
        spark, "quality"
    )

    def check_table(table: TableSpec) -> DataFrame:
        df = data.read(table)
        violations = save(
            find_constraint_violations(df, table),
            f"{output_dir}/constraint_violations/{table.name}",
        )
        violation_counts = violations.groupBy("column_name", "rule").agg(
            F.sum("copies").alias("violations")
        )
        return _count_checked_rows(df, table).join(
            violation_counts, ["column_name", "rule"], "left"
        )

    counts = union_all(map_concurrently(spark, check_table, STORED_TABLES)).fillna(
        {"violations": 0}
    )
    return counts.select(
        "table_name", "column_name", "rule", "checked_rows", "violations", "longest"
    )
