"""Find the nearest neighbours of watchlist securities by return correlation."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from factorsieve.correlation.vectors import (
    compute_correlation_matrix,
    build_return_vectors,
)
from factorsieve.operators.tiles import BLOCK_ROWS, map_tiles_between
from factorsieve.sources.market import MarketData

_DECIMALS = 6


def find_nearest_peers(
    watchlist_df: DataFrame,
    candidates_df: DataFrame,
    peers: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the most correlated candidates for each watchlist ``ticker``, excluding itself.

    Correlations are rounded to six decimals, and ties are broken by ticker.
    """

    def find_top_k_in_tile(queries: pa.Table, candidates: pa.Table) -> dict:
        candidates = candidates.sort_by("ticker")
        scaled = compute_correlation_matrix(queries, candidates) * 10**_DECIMALS
        rounded = np.trunc(scaled + np.copysign(0.5, scaled)) / 10**_DECIMALS
        # Take one extra candidate to allow for the self-match, which is filtered out later.
        top_indices = np.argsort(-rounded, axis=1, kind="stable")[:, : peers + 1]
        query_idx = np.repeat(np.arange(len(top_indices)), top_indices.shape[1])
        candidate_idx = top_indices.ravel()
        return {
            "ticker": queries["ticker"].take(query_idx),
            "peer_ticker": candidates["ticker"].take(candidate_idx),
            "correlation": rounded[query_idx, candidate_idx],
        }

    input_dfs = [df.select("ticker", "returns") for df in (watchlist_df, candidates_df)]
    rank_window = Window.partitionBy("ticker").orderBy(
        desc("correlation"), "peer_ticker"
    )
    return (
        map_tiles_between(
            *input_dfs,
            find_top_k_in_tile,
            "ticker string, peer_ticker string, correlation double",
            block_rows
        )
        .filter("ticker != peer_ticker")
        .select(
            "ticker",
            row_number().over(rank_window).alias("peer_rank"),
            "peer_ticker",
            "correlation",
        )
        .filter(col("peer_rank") <= peers)
    )


def watchlist_peers(
    spark: SparkSession,
    data_dir: str,
    peers: int = 10,
    watchlist: Sequence[str] | None = None,
) -> DataFrame:
    """Find the securities whose daily returns are most correlated with each watchlist ticker (ten by default)."""
    data = MarketData(spark, data_dir)
    vectors = build_return_vectors(data.prices)
    watchlist_df, candidates_df = (
        vectors.join(df, "security_id")
        for df in (data.watched(watchlist), data.securities)
    )
    return find_nearest_peers(watchlist_df, candidates_df, peers)
