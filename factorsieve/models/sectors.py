"""Predict a security's sector from its daily returns.

A nearest-centroid classifier assigns each security the sector with the most similar returns, so the
cost is linear in the number of securities. Each security is first excluded from its own sector's
centroid, which makes every prediction an exact leave-one-out test of the stored label.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from factorsieve.correlation.vectors import build_return_vectors, standardise
from factorsieve.folders import materialise
from factorsieve.ingest.profiles import UNKNOWN_SECTOR
from factorsieve.operators.tiles import (
    BLOCK_ROWS,
    as_list_array,
    as_matrix,
    map_tiles_between,
)
from factorsieve.sources.market import MarketData


def classify_sectors(securities: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Assign each ``ticker`` a ``predicted_sector`` from its ``returns``, training on rows with a ``sector_name``."""
    rank_returns_udf = arrow_udf(_rank_daily_returns, "array<double>")
    rank_vectors = materialise(
        securities.select(
            "ticker", "sector_name", rank_returns_udf("returns").alias("shape")
        )
    )
    centroids = materialise(
        rank_vectors.where("sector_name IS NOT NULL")
        .select("sector_name", posexplode("shape").alias("day", "value"))
        .groupBy("sector_name", "day")
        .agg(F.sum("value").alias("value"), count("*").alias("members"))
        .groupBy("sector_name")
        .agg(
            sort_array(collect_list(struct("day", "value")))["value"].alias("total"),
            F.max("members").alias("members"),
        )
    )
    predictions = (
        map_tiles_between(
            rank_vectors,
            centroids,
            _find_nearest_sector,
            "ticker string, sector string, likeness double",
            block_rows,
        )
        .where(col("likeness") > -np.inf)
        .groupBy("ticker")
        .agg(max_by("sector", struct("likeness", "sector")).alias("predicted_sector"))
    )
    return rank_vectors.drop("shape").join(predictions, "ticker", "left")


def _rank_daily_returns(returns: pa.Array) -> pa.Array:
    """Convert each security's returns to standardised ranks, so a single outlier cannot determine its sector."""
    return as_list_array(
        standardise(pd.DataFrame(as_matrix(returns)).rank(axis=1).to_numpy())
    )


def _find_nearest_sector(securities: pa.Table, sectors: pa.Table) -> dict:
    """Find each security's nearest sector by cosine similarity to the sum of that sector's other members."""
    sectors = sectors.sort_by([("sector_name", "descending")])
    rank_vectors = as_matrix(securities["shape"])
    sector_sums = as_matrix(sectors["total"])
    is_own_sector = (
        securities["sector_name"].to_numpy()[:, None]
        == sectors["sector_name"].to_numpy()
    )
    # Rank vectors have unit norm, so the leave-one-out adjustment can be derived from the dot product.
    dot_products = rank_vectors @ sector_sums.T
    squared_norms = (sector_sums**2).sum(axis=1) - is_own_sector * (
        2 * dot_products - 1
    )
    similarity = (dot_products - is_own_sector) / np.sqrt(
        np.maximum(squared_norms, 1e-12)
    )
    similarity[is_own_sector & (sectors["members"].to_numpy() == 1)] = -np.inf
    return {
        "ticker": securities["ticker"],
        "sector": sectors["sector_name"].take(similarity.argmax(axis=1)),
        "likeness": similarity.max(axis=1),
    }


def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sector for securities whose label is missing or 'Unknown', and check the existing labels."""
    data = MarketData(spark, data_dir)
    known_sectors = data.sectors.where(col("sector_name") != UNKNOWN_SECTOR)
    securities = build_return_vectors(data.prices).join(data.securities, "security_id")
    return classify_sectors(securities.join(known_sectors, "sector_id", "left"))
