"""Cluster highly correlated securities within each sector.

The search must be exact, and in 120 dimensions no exact index outperforms matrix multiplication.
All pairs within a sector are therefore compared tile by tile, so compute cost is quadratic in
sector size. Output stays small: each tile emits at most one row per security, even if the graph is
fully connected. If a few missed edges are acceptable, ``approx_correlated_pairs`` is cheaper.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from factorsieve.correlation.vectors import (
    compute_correlation_matrix,
    build_return_vectors,
)
from factorsieve.folders import materialise
from factorsieve.operators.components import connected_components
from factorsieve.operators.tiles import BLOCK_ROWS, map_tiles_within
from factorsieve.sources.market import MarketData

LINK_CORRELATION_THRESHOLD = 0.85


def cluster_by_correlation(
    securities: DataFrame,
    threshold: float = LINK_CORRELATION_THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each ticker's cluster (labelled by its smallest ticker), cluster size and degree (``links``)."""

    def process_tile(left: pa.Table, right: pa.Table) -> dict:
        adjacency = compute_correlation_matrix(left, right) >= threshold
        return _summarise_tile_edges(
            adjacency,
            left["security_id"].to_numpy(),
            right["security_id"].to_numpy(),
            left is right,
        )

    sector_vectors_df = securities.select("sector_id", "security_id", "returns").filter(
        "sector_id IS NOT NULL"
    )
    edges_df = materialise(
        map_tiles_within(
            sector_vectors_df,
            ["sector_id"],
            "security_id",
            process_tile,
            "security_id long, anchor long, links long",
            block_rows,
        )
    )
    components_df = connected_components(
        edges_df.select("security_id", "anchor")
    ).withColumnRenamed("node", "security_id")
    members_df = materialise(
        securities.join(components_df, "security_id", "left")
        .join(
            edges_df.groupBy("security_id").agg(F.sum("links").alias("links")),
            "security_id",
            "left",
        )
        .selectExpr(
            "ticker",
            "coalesce(root, security_id) AS root",
            "zeroifnull(links) AS links",
        )
    )
    clusters_df = members_df.groupBy("root").agg(
        F.min("ticker").alias("group_ticker"), count("*").alias("group_size")
    )
    return members_df.join(materialise(clusters_df), "root").select(
        "ticker", "group_ticker", "group_size", "links"
    )


def _summarise_tile_edges(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray, same_block: bool
) -> dict:
    """Return the degree and component representative (``anchor``) of each security with an edge in the tile."""
    if same_block:
        np.fill_diagonal(adjacency, True)
    left_degrees = adjacency.sum(axis=1) - same_block
    right_degrees = adjacency.sum(axis=0) * (not same_block)

    left_labels = np.full(len(left_ids), -1)
    right_labels = np.full(len(right_ids), -1)
    for seed in np.flatnonzero(left_degrees):
        left_frontier = [seed] if left_labels[seed] < 0 else []
        while len(left_frontier):
            left_labels[left_frontier] = seed
            right_frontier = np.flatnonzero(
                adjacency[left_frontier].any(axis=0) & (right_labels < 0)
            )
            right_labels[right_frontier] = seed
            left_frontier = np.flatnonzero(
                adjacency[:, right_frontier].any(axis=1) & (left_labels < 0)
            )

    degrees = np.concatenate([left_degrees, right_degrees])
    return {
        "security_id": np.concatenate([left_ids, right_ids])[degrees > 0],
        "anchor": left_ids[np.concatenate([left_labels, right_labels])[degrees > 0]],
        "links": degrees[degrees > 0],
    }


def comovement_groups(
    spark: SparkSession, data_dir: str, threshold: float = LINK_CORRELATION_THRESHOLD
) -> DataFrame:
    """Cluster highly correlated securities within each sector to help diversify a screen's selections."""
    data = MarketData(spark, data_dir)
    return cluster_by_correlation(
        build_return_vectors(data.prices).join(data.securities, "security_id"),
        threshold,
    )
