"""Extract the market component of daily returns using principal component analysis (PCA)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from factorsieve.correlation.vectors import (
    WINDOW_DAYS,
    build_return_vectors,
    standardise,
    standardise_returns,
)
from factorsieve.operators.tiles import as_matrix
from factorsieve.sources.market import MarketData


def compute_first_pc_loadings(vectors: DataFrame) -> DataFrame:
    """Return each security's correlation with the first principal component, signed so the sum is positive.

    The component is computed from the days-by-days Gram matrix, whose size is independent of the universe size.
    """
    moments = _compute_second_moments(vectors)
    gram_matrix = moments[:-1, :-1]
    daily_sums = moments[-1, :-1]
    num_securities = moments[-1, -1]
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    component = (
        eigenvectors[:, -1]
        if eigenvectors[:, -1] @ daily_sums >= 0
        else -eigenvectors[:, -1]
    )

    @arrow_udf("double")
    def compute_loading(returns: pa.Array) -> pa.Array:
        return pa.array(standardise(as_matrix(returns)) @ component)

    explained_variance_ratio = lit(float(eigenvalues[-1] / max(num_securities, 1)))
    return vectors.select(
        "security_id",
        compute_loading("returns").alias("loading"),
        explained_variance_ratio.alias("explained_share"),
    )


def _compute_second_moments(vectors: DataFrame) -> np.ndarray:
    """Sum the outer products of the standardised vectors, each augmented with a trailing 1."""
    size = WINDOW_DAYS + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            augmented = np.column_stack(
                [standardise_returns(batch), np.ones(batch.num_rows)]
            )
            total += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cell_sums = (
        vectors.mapInArrow(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    moments = np.zeros(size * size)
    moments[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return moments.reshape(size, size)


def market_component_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's loading on the first principal component of daily returns."""
    return compute_first_pc_loadings(
        build_return_vectors(MarketData(spark, data_dir).prices)
    )
