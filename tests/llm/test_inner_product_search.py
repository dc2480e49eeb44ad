"""Tests for exact top-k inner product search, checked against brute force."""

import numpy as np
import pytest

from factorsieve.llm.inner_product_search import (
    NormSortedVectors,
    find_top_k_inner_products,
)
from factorsieve.llm.queries import nearest_embeddings
from factorsieve.session import create_local_df
from tests.llm.corpora import with_colliding_columns
from tests.support import INF, NAN, rows


def brute_force_top_k(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        ranked_ids = sorted(
            (vec_id for vec_id in range(len(vectors)) if vec_id != query_id),
            key=lambda vec_id: -scores[vec_id],
        )
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], start=1)
        ]
    return results


@pytest.mark.parametrize(
    ("kind", "block_rows"), [("long", 8192), ("long", 50), ("double", 300)]
)
def test_results_match_brute_force_with_ties_and_duplicates(spark, kind, block_rows):
    vectors = np.random.default_rng(0).integers(-3, 4, (900, 8))
    vectors[::3], vectors[14], vectors[100:110] = vectors[0], 0, vectors[100:110] * 1000
    vectors = vectors if kind == "long" else vectors / 4
    schema = f"vec_id long, embedding array<{kind}>"
    vectors_df = with_colliding_columns(
        create_local_df(spark, enumerate(vectors.tolist()), schema)
    )
    result_df = find_top_k_inner_products(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, k=20, block_rows=block_rows
    )
    assert sorted(rows(result_df)) == brute_force_top_k(vectors, range(0, 900, 7), 20)


def test_bounds_prune_most_pairs_when_norms_and_variances_are_skewed():
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(20_000, 32))
        * 0.8 ** np.arange(32)
        * rng.lognormal(0, 0.5, (20_000, 1))
    )
    vectors = vectors @ np.linalg.qr(rng.normal(size=(32, 32)))[0]
    index = NormSortedVectors(np.arange(len(vectors)), vectors, leading_energy=0.85)
    _, ids, _ = index.search(vectors[:50], k=5, own_ids=np.arange(50))
    assert ids.tolist() == [row[2] for row in brute_force_top_k(vectors, range(50), 5)]
    assert index.scored < 0.02 * 50 * len(vectors)


def test_handles_edge_case_vectors(spark, tmp_path):
    data = [
        (0, [1.0, -0.01]),
        (0, [1.0, -0.01]),
        (1, [0.5]),
        (2, [0.5, 0.5, 9.0]),
        (2, [0.75, 0.0]),
        (3, []),
        (None, [1.0, 1.0]),
        *zip(
            range(20, 200, 20),
            [None, [1.0, None], [NAN, 1.0], [INF, 1.0], [-INF, 1.0], [1e30, 1.0]],
        ),
    ]
    create_local_df(spark, data, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert sorted(rows(nearest_embeddings(spark, str(tmp_path)))) == [
        (0, 1, 1, 2048),
        (0, 2, 2, 2016),
        (0, 3, 3, 0),
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    df = create_local_df(spark, [(1, [1])], "vec_id long, embedding array<int>")
    for queries_df, vectors_df in ((df, df.limit(0)), (df.limit(0), df), (df, df)):
        assert find_top_k_inner_products(queries_df, vectors_df, k=3).collect() == []
