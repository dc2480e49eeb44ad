"""DataFrame helpers shared by the corpus operators."""

import json
import string
from collections.abc import Callable, Iterable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit, struct, translate

from factorsieve.folders import materialise, staging_scope

_STEP_SPARK_CONF = {
    # Delete a step's shuffle files once its result is written, so they don't fill the executors' disks.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def utf8_bytes(column: str) -> Column:
    """Encode a column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def long_array_literal(values: Iterable[int]) -> Column:
    """Build an ``array<long>`` literal, sending all values to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), "array<long>")


def pack(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the working columns."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack(packed_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the input columns and append the result columns, replacing any with the same name."""
    passthrough_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    columns = {name: col("row")[name] for name in passthrough_cols} | result_cols
    return packed_df.select(*(column.alias(name) for name, column in columns.items()))


def staged_step(rows: DataFrame) -> DataFrame:
    """Run ``materialise`` for a text-heavy step, defaulting to small Arrow batches and shuffle file cleanup."""
    conf = rows.sparkSession.conf
    unset_keys = [key for key in _STEP_SPARK_CONF if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _STEP_SPARK_CONF[key])
    try:
        return materialise(rows)
    finally:
        for key in unset_keys:
            conf.unset(key)


def materialise_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the result of ``build_df`` and delete any intermediate results it staged."""
    outer_context = copy_context()
    with staging_scope():
        return outer_context.run(staged_step, build_df())
