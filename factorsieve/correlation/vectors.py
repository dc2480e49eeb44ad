"""Build and standardise a vector of recent returns for each security."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    size,
    sort_array,
    struct,
    zip_with,
)

from factorsieve.folders import materialise
from factorsieve.functions.arithmetic import to_ticks
from factorsieve.operators.tiles import as_matrix

WINDOW_DAYS = 120


def build_return_vectors(prices: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Return a ``returns`` array per security covering the market's last ``days`` trading dates.

    A security is included only if its price is positive on all of those dates and the preceding one,
    and its returns are not constant.
    """
    recent_dates = prices.select("date").distinct().orderBy(desc("date")).take(days + 1)
    start_date = recent_dates[-1].date if recent_dates else None
    closes = sort_array(
        collect_list(struct("date", to_ticks("adj_close").alias("price")))
    )["price"]
    returns = zip_with(
        F.slice("closes", 2, days),
        F.slice("closes", 1, days),
        lambda curr, prev: curr / prev - 1,
    )
    return materialise(
        prices.filter((col("date") >= start_date) & (col("adj_close") > 0))
        .repartition("security_id")
        .groupBy("security_id")
        .agg(closes.alias("closes"))
        .filter(size("closes") == days + 1)
        .select("security_id", returns.alias("returns"))
        .filter("array_min(returns) < array_max(returns)")
    )


def standardise(matrix: np.ndarray) -> np.ndarray:
    """Centre and L2-normalise each row, so that the dot product of two rows equals their correlation."""
    centred = matrix - matrix.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def standardise_returns(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the batch's ``returns`` column as a standardised matrix with one row per security."""
    return standardise(as_matrix(batch["returns"]))


def compute_correlation_matrix(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute pairwise Pearson correlations between the securities in ``left`` and ``right``."""
    return standardise_returns(left) @ standardise_returns(right).T
