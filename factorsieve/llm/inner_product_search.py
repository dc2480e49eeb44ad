"""Exact maximum inner product search with norm and partial-sum pruning, based on Li et al. (2017).

Query blocks are paired with vector blocks in tiles of bounded size. Each tile rotates both into the
SVD basis of its vectors, which preserves inner products and concentrates their energy in the leading
dimensions, then scans the vectors by descending norm. By the Cauchy-Schwarz inequality, a query can
terminate once its norm times the next vector's norm is below its k-th score. A pair is pruned when
the partial sum over the leading dimensions, plus the product of the residual norms, is below that score.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import aggregate, col, desc, lit, row_number
from pyspark.sql.types import IntegralType

from factorsieve.llm.arrays import expand_ranges, run_start_mask, run_start_indices
from factorsieve.operators.tiles import map_tiles_between

_QUERY_BATCH_SIZE = 128
_MAX_VECTOR_BATCH_SIZE = 512
_COMPONENTS_PER_BATCH = 1 << 18
# Bounds are widened by this fraction of the product of the norms, well above any rounding error in the rotation.
_BOUND_TOLERANCE = 1e-9
_MAX_SQUARED_NORM = {"long": 9e18, "double": 1e300}


def find_top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own_id: bool = True,
    leading_energy: float = 0.85,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer id and an array column; other columns are ignored. Ties go to the smaller
    id. Scores are exact longs if both arrays hold integers, and doubles otherwise. The partial sum covers
    the dimensions that account for a ``leading_energy`` fraction of the vectors' squared norm.

    A row is dropped if its id or vector is null, a component is null or not finite, or its squared
    norm overflows the score type. Shorter vectors are zero-padded. Each input is deduplicated by id,
    keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema[vector_col].dataType.elementType for df in (queries, vectors)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )

    def select_valid_rows(df: DataFrame) -> DataFrame:
        typed_df = df.select(
            col(id_col).cast("long").alias("id"),
            col(vector_col).cast(f"array<{score_type}>").alias("v"),
        )
        squared_norm = aggregate(
            "v", lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        return typed_df.filter(
            col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM[score_type])
        )

    candidates_df = map_tiles_between(
        select_valid_rows(queries),
        select_valid_rows(vectors),
        lambda left, right: _search_tile(
            left, right, k, exclude_own_id, leading_energy
        ),
        f"query_id long, vec_id long, score {score_type}",
        block_rows,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


class NormSortedVectors:
    """A block of vectors sorted by descending norm. ``scored`` counts the pairs that were not pruned."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leading_energy: float):
        float_vectors = vectors.astype(np.float64)
        order = np.lexsort((ids, -np.linalg.norm(float_vectors, axis=1)))
        self._ids = ids[order]
        self._vectors = vectors[order]
        _, singular_values, basis = np.linalg.svd(float_vectors, full_matrices=False)
        energy = np.cumsum(singular_values**2)
        self._leading_basis = basis[
            : np.searchsorted(energy, leading_energy * energy[-1]) + 1
        ].T
        self._lengths, self._rotated = self._rotate(self._vectors)
        self.scored = 0

    def search(
        self, queries: np.ndarray, k: int, own_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` matches per query as arrays of query row indices, vector ids and scores."""
        norms, rotated = self._rotate(queries)
        top_k = (np.zeros(0, np.int64), self._ids[:0], np.zeros(0, queries.dtype))
        thresholds = np.full(len(queries), -np.inf)
        start = 0
        while start < len(self._ids):
            active = np.flatnonzero(
                norms * self._lengths[start] * (1 + _BOUND_TOLERANCE) >= thresholds
            )
            if len(active) == 0:
                break
            end = start + min(start + k + 1, _MAX_VECTOR_BATCH_SIZE)
            rows, vector_idx = np.nonzero(
                rotated[active] @ self._rotated[start:end].T >= thresholds[active, None]
            )
            rows, vector_idx = active[rows], vector_idx + start
            scores = self._exact_scores(queries, rows, vector_idx)
            keep_mask = scores >= thresholds[rows]
            if own_ids is not None:
                keep_mask &= own_ids[rows] != self._ids[vector_idx]
            rows, ids, scores = map(
                np.append,
                top_k,
                (rows[keep_mask], self._ids[vector_idx[keep_mask]], scores[keep_mask]),
            )
            order = np.lexsort((ids, -scores, rows))
            ranks = np.arange(len(order)) - run_start_indices(
                run_start_mask(rows[order])
            )
            top_k = tuple(values[order[ranks < k]] for values in (rows, ids, scores))
            thresholds[rows[order[ranks == k - 1]]] = scores[order[ranks == k - 1]]
            start = end
        return top_k

    def _rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the norms, and reduced vectors whose inner products are the partial sum plus the residual bound."""
        float_vectors = vectors.astype(np.float64)
        norms = np.linalg.norm(float_vectors, axis=1)
        leading = float_vectors @ self._leading_basis
        residual_norms = np.linalg.norm(
            float_vectors - leading @ self._leading_basis.T, axis=1
        )
        return norms, np.column_stack(
            (leading, residual_norms, norms * _BOUND_TOLERANCE**0.5)
        )

    def _exact_scores(
        self, queries: np.ndarray, rows: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        self.scored += len(rows)
        scores = np.empty(len(rows), queries.dtype)
        batch_size = _COMPONENTS_PER_BATCH // queries.shape[1] + 1
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            scores[batch] = np.einsum(
                "ij,ij->i", queries[rows[batch]], self._vectors[vector_idx[batch]]
            )
        return scores


def _search_tile(
    queries: pa.Table,
    vectors: pa.Table,
    k: int,
    exclude_own_id: bool,
    leading_energy: float,
) -> dict:
    n_dims = max(
        table["v"].combine_chunks().value_lengths().to_numpy().max(initial=1)
        for table in (queries, vectors)
    )
    index = NormSortedVectors(*_deduplicate_by_id(vectors, n_dims), leading_energy)
    query_ids, matrix = _deduplicate_by_id(queries, n_dims)
    results = []
    for batch in (
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(matrix), _QUERY_BATCH_SIZE)
    ):
        rows, ids, scores = index.search(
            matrix[batch], k, query_ids[batch] if exclude_own_id else None
        )
        results.append((query_ids[batch][rows], ids, scores))
    return dict(
        zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
    )


def _deduplicate_by_id(table: pa.Table, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct ids and zero-padded vectors. Rows with the same id are always in the same block."""
    ids = table["id"].to_numpy()
    vectors = table["v"].combine_chunks()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(ids), n_dims), values.dtype)
    matrix[expand_ranges(np.zeros_like(ids), vectors.value_lengths().to_numpy())] = (
        values
    )
    order = np.argsort(ids)
    if not run_start_mask(ids[order]).all():
        order = np.lexsort((*matrix.T[::-1], ids))
    order = order[run_start_mask(ids[order])]
    return ids[order], matrix[order]
