"""Tests that sketch-based approximations stay within their documented error bounds."""

import numpy as np
import pytest

from factorsieve.quality.feeds import approx_feed_cardinality, estimate_cardinality
from factorsieve.research.distributions import (
    RETURN_QUANTILES,
    approx_pe_percentiles,
    approx_return_quantiles,
)
from factorsieve.sources.market import MarketData
from factorsieve.sources.schemas import FEED_BARS
from tests.support import (
    assert_same_table,
    collect_by_key,
    run_on_markets,
    rows,
    run_sql,
    run_sql_to_pandas,
)

POOLED_RETURNS_SQL = """
SELECT sector_name, date_trunc('month', date)::DATE AS month, list(daily_return ORDER BY daily_return) AS returns
FROM {{factors/traded_returns}} JOIN {{sources/classified}} USING (security_id) GROUP BY ALL
"""
POSITIVE_RATIOS_SQL = """
SELECT security_id, date, round(pe_ratio::DECIMAL(38, 9), 2)::DOUBLE AS pe_ratio
FROM {{factors/point_in_time_valuation}} v JOIN daily_prices USING (security_id, date)
WHERE adj_close > 0 AND v.pe_ratio > 0
"""
EXACT_CARDINALITY_SQL = """
SELECT coalesce(month, 'all') AS period, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, ts::DATE))
FROM (SELECT *, strftime(ts, '%Y-%m') AS month FROM feed_bars WHERE symbol IS NOT NULL AND ts IS NOT NULL)
GROUP BY ROLLUP (month)
"""


@pytest.fixture
def folders(samples, odd_market, empty_market):
    """Return the dataset folders. Only the largest sample has enough rows for the sketches to be lossy."""
    return [str(samples / "sf0.1"), odd_market, empty_market]


def test_quantiles_are_observed_returns_within_rank_error(spark, folders):
    for folder in folders:
        pooled_returns = (
            run_sql_to_pandas(folder, POOLED_RETURNS_SQL)
            .set_index(["sector_name", "month"])
            .returns
        )
        actual = approx_return_quantiles(spark, folder).collect()
        assert len(actual) == len(pooled_returns)
        for group in actual:
            returns = pooled_returns[group.sector_name, group.month]
            assert group.return_count == len(returns)
            for name, probability in RETURN_QUANTILES.items():
                ranks = np.flatnonzero(returns == group[name]) + 1
                assert (
                    np.abs(ranks - probability * len(returns)).min()
                    <= 0.002 * len(returns) + 1
                )


def test_pe_percentiles_are_monotonic_and_within_rank_error(spark, folders):
    for folder, actual in run_on_markets(spark, approx_pe_percentiles, folders):
        assert_same_table(
            actual.drop("percentile"), run_sql(folder, POSITIVE_RATIOS_SQL)
        )
        ratio_stats = (
            actual.to_pandas()
            .groupby("pe_ratio")
            .percentile.agg(["min", "max", "size"])
        )
        exact_cdf = ratio_stats["size"].cumsum() / actual.num_rows
        assert ratio_stats["min"].equals(ratio_stats["max"])
        assert ratio_stats["min"].is_monotonic_increasing
        assert (
            ratio_stats["min"]
            .between(exact_cdf.shift(fill_value=0) - 0.003, exact_cdf + 0.003)
            .all()
        )


def test_cardinality_estimates_are_close_to_exact_counts(spark, folders):
    for folder in folders:
        expected = {
            period: counts
            for period, *counts in run_sql_to_pandas(
                folder, EXACT_CARDINALITY_SQL
            ).values
        }
        actual = collect_by_key(
            approx_feed_cardinality(spark, folder),
            "period",
            "row_count",
            "symbols",
            "symbol_days",
        )
        assert actual.keys() == expected.keys()
        for period, (row_count, *estimates) in actual.items():
            assert row_count == expected[period][0]
            assert estimates == pytest.approx(expected[period][1:], rel=0.04)


def test_cardinality_estimates_are_unaffected_by_duplicates_and_row_order(
    spark, samples
):
    bars_df = MarketData(spark, str(samples / "sf0.1")).read(FEED_BARS)
    estimates = [
        sorted(rows(estimate_cardinality(feed_df).drop("row_count")))
        for feed_df in (
            bars_df,
            bars_df.coalesce(1),
            bars_df.union(bars_df).repartition(7),
        )
    ]
    assert estimates[0] == estimates[1] == estimates[2]
