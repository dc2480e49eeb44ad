"""Tests that portfolio weights satisfy their constraints and optimality conditions."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from factorsieve.portfolio.long_short import (
    optimised_factor_portfolio,
    scale_to_mandate,
)
from factorsieve.portfolio.market_value import compute_capped_weights
from factorsieve.portfolio.optimiser import Mandate, optimise_weights
from factorsieve.portfolio.risk_based import (
    solve_risk_parity_weights,
    sector_risk_parity,
)
from factorsieve.research.backtests import (
    factor_portfolio_backtest,
    compute_realised_returns,
)
from factorsieve.session import create_local_df
from factorsieve.sources.market import MarketData
from tests.support import (
    collect_by_key,
    make_close_rows,
    make_listing_tables,
    run_on_markets,
    rows,
    run_sql_to_pandas,
    weekdays,
)

SECTOR_DAILY_RETURNS_SQL = """
SELECT date, sector_name, avg(daily_return) AS value
FROM {{factors/traded_returns}} JOIN {{sources/classified}} USING (security_id) GROUP BY ALL
"""


def test_weight_cap_is_reapplied_after_redistributing_excess(spark):
    records = zip("ABCD", [1000.0, 100.0, 3.0, 1.0], "XXXX")
    market_values = create_local_df(
        spark, records, "ticker string, market_value double, sector_name string"
    )
    weights = collect_by_key(
        compute_capped_weights(market_values, multiple=1.6), "ticker", "weight"
    )
    assert weights == pytest.approx({"A": 0.4, "B": 0.4, "C": 0.15, "D": 0.05})


def test_sectors_contribute_equal_risk(spark, samples, odd_market):
    for data_dir in (str(samples / "sf0.01"), odd_market):
        returns = (
            run_sql_to_pandas(data_dir, SECTOR_DAILY_RETURNS_SQL)
            .pivot(index="date", columns="sector_name", values="value")
            .dropna()
        )
        result = (
            sector_risk_parity(spark, data_dir)
            .toPandas()
            .set_index("sector_name")
            .loc[returns.columns]
        )
        contributions = result.weight * (returns.cov() @ result.weight)
        assert result.weight.min() > 0
        assert result.weight.sum() == pytest.approx(1)
        assert (contributions / contributions.mean()).values == pytest.approx(1)
        assert set(result.days) == {len(returns)}
        assert result.sector_vol_pct.values == pytest.approx(
            returns.std().values * 252**0.5 * 100
        )
        assert result.portfolio_vol_pct.values == pytest.approx(
            (returns @ result.weight).std() * 252**0.5 * 100
        )


@pytest.mark.parametrize(
    "second",
    [[10, 12, 9, 14, 11], [5, 5, 5, 5, 5], [3, 4, 2], []],
    ids=["twin", "frozen", "short", "none"],
)
def test_risk_parity_is_empty_without_invertible_covariance(spark, market, second):
    days = weekdays("2025-01-06", len(second))
    prices = make_close_rows(
        1, days, [10, 12, 9, 14, 11][: len(days)]
    ) + make_close_rows(2, days, second)
    assert sector_risk_parity(
        spark, market(**make_listing_tables(A="X", B="Y"), daily_prices=prices)
    ).isEmpty()


def test_factor_portfolio_satisfies_all_constraints(spark, markets):
    for _, result in run_on_markets(spark, optimised_factor_portfolio, markets):
        positions = result.to_pandas()
        risk = (positions.weight * positions.specific_vol_pct).pow(2).groupby(
            positions.month
        ).transform("sum") ** 0.5
        assert (
            positions.groupby(["month", "sector_name"])
            .weight.sum()
            .abs()
            .le(1e-12)
            .all()
        )
        assert positions.weight.abs().le(Mandate.position_limit).all()
        assert risk.le(Mandate.risk_target * 100 + 1e-9).all()
        assert (risk * positions.risk_calibration).values == pytest.approx(
            positions.portfolio_vol_pct.values
        )
        # The cumulative sum of a ticker's trades, including closing trades, equals its position.
        sorted_positions = positions.sort_values("month")
        assert sorted_positions.groupby(
            "ticker"
        ).trade.cumsum().values == pytest.approx(sorted_positions.weight.values)


@pytest.fixture(scope="module")
def optimise(spark):
    """Return a function that optimises 60 synthetic securities with drifting alphas over three months for a mandate."""
    rng = np.random.default_rng(8)
    alphas = np.cumsum(rng.normal(0, 0.003, (3, 60)), axis=0)
    variances = rng.uniform(0.002, 0.02, 60)
    candidates = create_local_df(
        spark,
        [
            (
                security_id,
                "XYZ"[security_id % 5 // 2],
                date(2025, month + 1, 1),
                alpha,
                variances[security_id],
            )
            for (month, security_id), alpha in np.ndenumerate(alphas)
        ],
        "security_id bigint, sector_name string, month date, alpha double, variance double",
    )

    def solve(mandate: Mandate):
        weights = (
            optimise_weights(candidates, mandate)
            .toPandas()
            .merge(candidates.toPandas())
            .sort_values("month")
        )
        return weights.assign(
            held=weights.groupby("security_id").weight.shift(fill_value=0)
        )

    return solve


def compute_dual_bound(month_positions, mandate: Mandate) -> float:
    """Compute an upper bound on one month's objective by minimising its Lagrangian dual with a grid search."""
    weights = np.linspace(-mandate.position_limit, mandate.position_limit, 401)[:, None]
    neutrality_multipliers = np.linspace(-0.003, 0.003, 61)[:, None, None]

    def evaluate_dual(risk_multiplier: float) -> float:
        total = risk_multiplier * mandate.monthly_variance
        for _, sector_positions in month_positions.groupby("sector_name"):
            alpha, variance, previous_weights = sector_positions[
                ["alpha", "variance", "held"]
            ].values.T
            objective = (
                alpha * weights
                - mandate.trading_cost * np.abs(weights - previous_weights)
                - risk_multiplier * variance * weights**2
            )
            total += (
                (objective - neutrality_multipliers * weights)
                .max(axis=1)
                .sum(axis=1)
                .min()
            )
        return total

    return min(map(evaluate_dual, np.geomspace(1, 40, 40)))


def test_weights_are_near_optimal_and_costs_reduce_turnover(optimise):
    mandate = Mandate(risk_target=0.04, position_limit=0.03, trading_cost=0.001)
    with_costs = optimise(mandate)
    without_costs = optimise(replace(mandate, trading_cost=0.0))
    for _, positions in with_costs.groupby("month"):
        objective = (
            positions.alpha * positions.weight
            - mandate.trading_cost * (positions.weight - positions.held).abs()
        ).sum()
        assert objective >= 0.98 * compute_dual_bound(positions, mandate)
    assert with_costs.portfolio_vol_pct.values == pytest.approx(4, rel=0.02)
    assert (with_costs.weight - with_costs.held).abs().sum() < 0.95 * (
        without_costs.weight - without_costs.held
    ).abs().sum()


def test_mandate_rejects_zero_risk_target():
    with pytest.raises(ValueError):
        Mandate(risk_target=0)


def test_positions_earn_next_month_return_net_of_costs(spark, market):
    month_ends = ["2025-01-31", "2025-02-28", "2025-03-31"]
    data_dir = market(
        daily_prices=make_close_rows(1, month_ends, [10, 15, 30])
        + make_close_rows(2, month_ends[:2], [8, 6])
    )
    positions = create_local_df(
        spark,
        [
            (date(2025, month, 1), security_id, weight, trade, abs(trade) / 8, 4.0)
            for month in (1, 2, 3)
            for security_id, weight in ((1, 0.5), (2, -0.5))
            for trade in [weight if month == 1 else 0.0]
        ],
        "month date, security_id bigint, weight double, trade double, cost double, portfolio_vol_pct double",
    )
    realised = compute_realised_returns(positions, MarketData(spark, data_dir).prices)
    assert rows(
        realised, "month", "turnover", "gross_return", "net_return", "cumulative_return"
    ) == [
        ("2025-02-01", 1.0, 0.375, 0.25, 0.25),
        ("2025-03-01", 0.0, 0.5, 0.5, 0.875),
    ]


def test_realised_risk_is_near_the_target(spark, samples):
    backtest = factor_portfolio_backtest(spark, str(samples / "sf0.1")).toPandas()
    assert len(backtest) == 17
    assert backtest.gross_return.std() * 12**0.5 == pytest.approx(
        Mandate.risk_target, rel=0.2
    )
    assert backtest.gross_exposure.max() <= Mandate.gross_limit


def test_tight_position_limits_keep_risk_below_target(optimise):
    mandate = Mandate(position_limit=0.002, trading_cost=0.0)
    weights = optimise(mandate)
    assert weights.portfolio_vol_pct.max() < 1
    for _, group in weights.groupby(["month", "sector_name"]):
        optimum = (
            mandate.position_limit * (group.alpha - group.alpha.median()).abs().sum()
        )
        assert (group.alpha * group.weight).sum() >= 0.98 * optimum


def test_solvers_raise_on_non_convergence(optimise, monkeypatch):
    monkeypatch.setattr("factorsieve.portfolio.optimiser._MOST_PASSES", 1)
    monkeypatch.setattr("factorsieve.portfolio.risk_based._NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError):
        optimise(Mandate())
    with pytest.raises(ArithmeticError):
        solve_risk_parity_weights(np.array([[1.0, 0.9], [0.9, 4.0]]))


def test_risk_is_calibrated_on_completed_months_and_gross_exposure_is_capped(
    spark, market
):
    months = [date(2025, month, 1) for month in range(1, 5)]
    prices = MarketData(
        spark, market(daily_prices=make_close_rows(1, months, [100, 102, 99.96, 500]))
    ).prices
    schema = "month date, security_id bigint, weight double, portfolio_vol_pct double"
    # Predicted risk is 1% a month. Returns of 2% and -2% have a sample variance of 8, which is blended with the prior of 1.
    weights = create_local_df(
        spark, [(month, 1, 1.0, 12**0.5) for month in months[:3]], schema
    )
    scaled = scale_to_mandate(
        weights, prices, Mandate(risk_target=12**0.5 / 100, gross_limit=0.8)
    ).orderBy("month")
    expected = [(0.8, 1), (0.8, 1), (4.5**-0.5, 4.5**0.5)]
    assert rows(scaled, "weight", "risk_calibration") == [
        pytest.approx(row) for row in expected
    ]
