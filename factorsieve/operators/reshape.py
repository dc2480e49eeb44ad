"""Union DataFrames, and pivot or unpivot them when the column labels come from the data."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, posexplode, when


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def pivot_wide(
    df: DataFrame, index_col: str, label_col: str, value_col: str, shown: str = "true"
) -> DataFrame:
    """Pivot to one row per ``index_col`` value and one column per distinct label, in code point order.

    Columns are named ``"<position> <label>"``. The prefix prevents collisions between labels that
    differ only in case, which Spark treats as one column, and between a label and the index column.
    Rows that fail the ``shown`` predicate contribute no values, but their labels still get a column.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    labels = [
        row[0]
        for row in df.select(label_col).distinct().orderBy(label_col).take(limit + 1)
    ]
    if len(labels) > limit:
        raise ValueError(
            f"{label_col} has over {limit} values; raise spark.sql.pivotMaxValues to make each a column"
        )
    if not labels:
        return df.select(index_col)
    agg_exprs = [
        F.max(when(col(label_col) == label, col(value_col))).alias(
            f"{position} {label}"
        )
        for position, label in enumerate(labels, start=1)
    ]
    return df.filter(shown).groupBy(index_col).agg(*agg_exprs)


def unpivot_wide(
    wide_df: DataFrame, label_col: str, position_col: str, value_col: str
) -> DataFrame:
    """Unpivot a table of doubles to one row per cell. This is the inverse of ``pivot_wide``."""
    index_col, *pivot_cols = wide_df.columns
    labels = lit([column.partition(" ")[2] for column in pivot_cols]).cast(
        "array<string>"
    )
    # Rename columns by position to avoid quoting special characters in the labels.
    safe_names = [f"cell{index}" for index in range(len(pivot_cols))]
    cells = posexplode(array(*safe_names).cast("array<double>")).alias(
        "_offset", value_col
    )
    return (
        wide_df.toDF(index_col, *safe_names)
        .select(index_col, cells)
        .select(
            index_col,
            get(labels, "_offset").alias(label_col),
            (col("_offset") + 1).alias(position_col),
            value_col,
        )
    )


def count_rows_by_key(dfs_by_name: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per key found in any input, with a row count column named after each input."""
    tagged_df = union_all(
        df.select(key, lit(True).alias(name)) for name, df in dfs_by_name.items()
    )
    return tagged_df.groupBy(key).agg(
        *[count(name).alias(name) for name in dfs_by_name]
    )
