"""Find highly correlated pairs using random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002).

Each band hashes a security to the signs of several random projections. Exact correlations are computed
only for securities that share a bucket, so false negatives are possible but false positives are not.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, posexplode

from factorsieve.correlation.vectors import (
    WINDOW_DAYS,
    compute_correlation_matrix,
    build_return_vectors,
    standardise,
)
from factorsieve.folders import materialise
from factorsieve.operators.tiles import (
    BLOCK_ROWS,
    as_list_array,
    as_matrix,
    map_tiles_within,
)
from factorsieve.sources.market import MarketData

PAIR_CORRELATION_THRESHOLD = 0.9
# False-negative rate for a pair exactly at the threshold. The rate is lower for more correlated pairs.
MISS_RATE = 0.005

_TARGET_BUCKET_ROWS = 512
_MIN_BITS = 4
_SEED = 20_020_519


def choose_lsh_params(
    num_securities: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the bits per key needed to keep buckets small and the number of bands needed to meet ``miss_rate``."""
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie strictly between 0 and 1")
    num_bits = max((num_securities // _TARGET_BUCKET_ROWS).bit_length(), _MIN_BITS)
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    return num_bits, math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def find_correlated_pairs(
    vectors: DataFrame,
    threshold: float = PAIR_CORRELATION_THRESHOLD,
    miss_rate: float = MISS_RATE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return distinct pairs with a correlation at or above ``threshold``, with the lower id first."""
    num_bits, num_bands = choose_lsh_params(vectors.count(), threshold, miss_rate)
    hyperplanes = np.random.default_rng(_SEED).standard_normal(
        (WINDOW_DAYS, num_bands * num_bits)
    )

    @arrow_udf("array<bigint>")
    def compute_band_keys(returns: pa.Array) -> pa.Array:
        sign_bits = standardise(as_matrix(returns)) @ hyperplanes > 0
        return as_list_array(
            sign_bits.reshape(-1, num_bands, num_bits) @ (1 << np.arange(num_bits))
        )

    def find_pairs_in_tile(left: pa.Table, right: pa.Table) -> dict:
        correlation = compute_correlation_matrix(left, right)
        is_match = correlation >= threshold
        i, j = np.nonzero(np.triu(is_match, 1) if left is right else is_match)
        # Emit each pair only in the first band where it collides, which avoids a deduplication step.
        left_keys = as_matrix(left["keys"])
        right_keys = as_matrix(right["keys"])
        for earlier_band in range(left["band"][0].as_py()):
            no_collision = left_keys[i, earlier_band] != right_keys[j, earlier_band]
            i, j = i[no_collision], j[no_collision]
        left_ids = left["security_id"].to_numpy()[i]
        right_ids = right["security_id"].to_numpy()[j]
        return {
            "security_a": np.minimum(left_ids, right_ids),
            "security_b": np.maximum(left_ids, right_ids),
            "correlation": np.minimum(correlation[i, j], 1.0),
        }

    hashed_df = materialise(vectors.withColumn("keys", compute_band_keys("returns")))
    buckets_df = hashed_df.select("*", posexplode("keys").alias("band", "key"))
    schema = "security_a long, security_b long, correlation double"
    return map_tiles_within(
        buckets_df,
        ["band", "key"],
        "security_id",
        find_pairs_in_tile,
        schema,
        block_rows,
    )


def approx_correlated_pairs(
    spark: SparkSession,
    data_dir: str,
    threshold: float = PAIR_CORRELATION_THRESHOLD,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Find pairs of securities with highly correlated returns across all sectors using approximate search."""
    return find_correlated_pairs(
        build_return_vectors(MarketData(spark, data_dir).prices), threshold, miss_rate
    )
