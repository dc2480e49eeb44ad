"""Tests for the correlation jobs against the full correlation matrix."""

import math

import numpy as np
import pytest

from factorsieve.correlation.groups import cluster_by_correlation
from factorsieve.correlation.market_component import market_component_loadings
from factorsieve.correlation.pairs import (
    approx_correlated_pairs,
    find_correlated_pairs,
    choose_lsh_params,
)
from factorsieve.correlation.peers import find_nearest_peers
from factorsieve.correlation.vectors import WINDOW_DAYS, build_return_vectors
from factorsieve.session import create_local_df
from factorsieve.sources.market import MarketData
from tests.support import (
    assert_same_table,
    collect_by_key,
    rows,
    run_sql,
    load_window_returns,
)


def find_exact_pairs(ids, returns: np.ndarray) -> dict[tuple, float]:
    corr_matrix = np.corrcoef(returns) if len(ids) > 1 else np.zeros((0, 0))
    return {
        (ids[i], ids[j]): corr_matrix[i, j]
        for i, j in zip(*np.nonzero(np.triu(corr_matrix >= 0.9, 1)))
    }


def assert_high_recall(actual: list[tuple], expected: dict[tuple, float]) -> None:
    actual_pairs = {(a, b): correlation for a, b, correlation in actual}
    false_negatives = expected.keys() - actual_pairs.keys()
    assert len(actual_pairs) == len(actual)
    assert actual_pairs == pytest.approx(
        {pair: expected[pair] for pair in actual_pairs}
    )
    assert len(false_negatives) <= math.ceil(len(expected) * 0.02)
    assert all(expected[pair] < 1 - 1e-12 for pair in false_negatives)


def test_lsh_has_high_recall_and_no_false_positives(spark, markets, samples):
    for folder in [*markets, str(samples / "sf0.1")]:
        returns = load_window_returns(folder)
        assert_high_recall(
            rows(approx_correlated_pairs(spark, folder)),
            find_exact_pairs(returns.index, returns.values),
        )


def test_near_threshold_and_identical_vector_pairs_are_found_once(spark):
    noise = np.random.default_rng(4).standard_normal((2, 300, WINDOW_DAYS))
    returns = np.vstack(
        [noise[0], noise[0] + 0.46 * noise[1], np.tile(noise[1, 0], (60, 1))]
    )
    vectors_df = create_local_df(
        spark, enumerate(returns.tolist()), "security_id bigint, returns array<double>"
    )
    actual = rows(find_correlated_pairs(vectors_df, block_rows=25))
    expected = find_exact_pairs(range(len(returns)), returns)
    assert_high_recall(actual, expected)
    borderline = {
        pair: correlation
        for pair, correlation in expected.items()
        if correlation < 0.95
    }
    assert len(borderline) > 150
    assert_high_recall([pair for pair in actual if pair[:2] in borderline], borderline)


def test_lsh_cost_grows_much_slower_than_pair_count():
    (small_bits, small_bands), (large_bits, large_bands) = (
        choose_lsh_params(size, 0.9, 0.005) for size in (2**13, 2**20)
    )
    assert large_bits == small_bits + 7
    assert large_bands < 4 * small_bands


def test_small_blocks_produce_same_groups_and_peers(spark, odd_market):
    market = MarketData(spark, odd_market)
    securities_df = build_return_vectors(market.prices).join(
        market.securities, "security_id"
    )
    groups = cluster_by_correlation(securities_df, block_rows=2).toArrow()
    watchlist_df = securities_df.join(market.watched(), "ticker", "left_semi")
    peers = find_nearest_peers(watchlist_df, securities_df, 10, block_rows=3).toArrow()
    assert max(groups["group_size"].to_pylist()) > 2
    assert_same_table(
        groups, run_sql(odd_market, "FROM {{correlation/comovement_groups}}")
    )
    assert_same_table(
        peers, run_sql(odd_market, "FROM {{correlation/watchlist_peers}}")
    )


def test_transitive_chain_and_identical_vectors_each_form_one_group(spark):
    # Sine waves with a phase offset of 0.4 have correlation cos(0.4) = 0.92; at twice that offset it is 0.70.
    angles = np.arange(WINDOW_DAYS) * 2 * np.pi / WINDOW_DAYS
    returns_by_ticker = {
        f"A{step:02}": np.sin(angles + 0.4 * step) for step in range(12)
    }
    returns_by_ticker |= {f"B{i:02}": np.sin(3 * angles) for i in range(40)}
    securities_df = create_local_df(
        spark,
        [
            (-i, ticker, 1, returns.tolist())
            for i, (ticker, returns) in enumerate(returns_by_ticker.items())
        ],
        "security_id bigint, ticker string, sector_id bigint, returns array<double>",
    )
    groups = collect_by_key(
        cluster_by_correlation(securities_df, block_rows=9),
        "ticker",
        "group_ticker",
        "group_size",
        "links",
    )
    assert groups.pop("A00") == groups.pop("A11") == ("A00", 12, 1)
    assert groups == {
        ticker: ("A00", 12, 2) if ticker < "B" else ("B00", 40, 39) for ticker in groups
    }
    assert len(groups) == 50


def test_loadings_match_first_principal_component_of_correlation_matrix(spark, markets):
    for folder in markets:
        returns = load_window_returns(folder)
        actual = (
            market_component_loadings(spark, folder)
            .toPandas()
            .sort_values("security_id")
        )
        assert list(actual.security_id) == list(returns.index)
        if not returns.empty:
            eigenvalues, eigenvectors = np.linalg.eigh(np.corrcoef(returns.values))
            expected_loadings = (
                eigenvectors[:, -1]
                * np.sqrt(eigenvalues[-1])
                * np.sign(eigenvectors[:, -1].sum())
            )
            assert actual.loading.values == pytest.approx(expected_loadings)
            assert actual.explained_share.values == pytest.approx(
                np.mean(expected_loadings**2)
            )
