"""A salted join that distributes hot keys across tasks, regardless of adaptive query execution settings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from factorsieve.folders import materialise
from factorsieve.session import get_shuffle_partitions

# Session config key for the target number of rows per salt value of a hot key.
ROWS_PER_SALT_CONF = "spark.factorsieve.rowsPerSalt"
_DEFAULT_ROWS_PER_SALT = 1000


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a salted inner, left, semi or anti join of ``df`` to ``lookup_df``, which has few rows per key.

    If ``lookup_df`` is small enough to broadcast, nothing is shuffled. Otherwise the most frequent keys
    are salted with a hash of the ``spread`` column, and their lookup rows are replicated for each salt.
    If row counts per key are already known, pass them as ``counts`` (the key and ``count``) to save a scan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of its lookup rows")
    if _fits_broadcast(lookup_df):
        return df.join(lookup_df, key, how)
    hot_keys_df = broadcast(
        materialise(
            _find_hot_keys(df.groupBy(key).count() if counts is None else counts, key)
        )
    )

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        return (
            side_df.join(hot_keys_df, col(key).eqNullSafe(col("_hot")), "left")
            .fillna({"_salts": 1})
            .drop("_hot")
        )

    salted_df = with_salt_count(df).withColumn(
        "_salt", pmod(xxhash64(spread), "_salts")
    )
    replicated_df = with_salt_count(lookup_df).withColumn(
        "_salt", expr("explode(sequence(0L, _salts - 1))")
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def _fits_broadcast(lookup_df: DataFrame) -> bool:
    """Apply the same size check that Spark uses to choose a broadcast join."""
    estimated_bytes = (
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= lookup_df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _find_hot_keys(counts: DataFrame, key: str) -> DataFrame:
    """Return at most one hot key per shuffle partition. No other key can exceed one partition's share of rows."""
    num_partitions = get_shuffle_partitions(counts.sparkSession)
    rows_per_salt = int(
        counts.sparkSession.conf.get(ROWS_PER_SALT_CONF, str(_DEFAULT_ROWS_PER_SALT))
    )
    # Salts are hash-partitioned, so several per partition are needed to balance the load.
    num_salts = least(ceil(col("count") / rows_per_salt), lit(8 * num_partitions))
    hot_keys_df = (
        counts.filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), key)
        .limit(num_partitions)
    )
    return hot_keys_df.select(col(key).alias("_hot"), num_salts.alias("_salts"))
