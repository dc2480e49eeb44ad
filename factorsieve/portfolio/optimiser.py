"""Distributed optimisation of monthly long-short portfolio weights.

In each month the weights ``w`` maximise expected return less a risk penalty and trading costs,

    sum(alpha * w) - risk_aversion / 2 * sum(variance * w ** 2) - trading_cost * sum(abs(w - last month's w))

subject to: each sector's weights sum to zero, no weight exceeds the position limit, and
``sum(variance * w ** 2)`` stays within the risk target.

The problem is solved by dual decomposition. Given dual prices for each month's risk and each
sector's net weight, every security's optimal weight path is computed in closed form, in parallel.
Each iteration aggregates the constraint violations by sector and month and updates the dual prices.
Any dual prices give an upper bound on the objective, and scaling the resulting weights down until
they are feasible gives a lower bound. Iteration stops when this duality gap is within tolerance in
every month. Only sector-month aggregates are collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from factorsieve.folders import materialise
from factorsieve.functions.arithmetic import clamp
from factorsieve.session import create_local_df

_SECTOR_MONTH_KEY = ["sector_name", "month"]
# One month of a weight path. ``give`` is the sensitivity of the frictionless (``ideal``) weight to expected return.
_STEP_SCHEMA = "month: date, weight: double, variance: double, alpha: double, held: double, ideal: double, give: double"

_MOST_PASSES = 200
# Duality gap tolerances: relative (to the month's upper bound) and absolute.
_TOLERANCE, _NEGLIGIBLE_GAIN = 0.005, 1e-9
# Net price offsets evaluated in each iteration, used to interpolate the update that zeroes a sector-month's net weight.
_TRIAL_CHANGES = sorted(
    [0.0, *(sign * 0.05 / 4**power for sign in (-1, 1) for power in range(9))]
)


@dataclass(frozen=True)
class Mandate:
    """Portfolio constraints, expressed as fractions of capital.

    ``risk_target`` is an annualised standard deviation, and ``trading_cost`` is paid on each unit traded.
    ``gross_limit`` caps gross (long plus short) exposure. ``risk_aversion`` matters only in months
    where the risk target is not binding.
    """

    risk_target: float = 0.04
    position_limit: float = 0.02
    trading_cost: float = 0.001
    gross_limit: float = 3.0
    risk_aversion: float = 3.0

    def __post_init__(self):
        positive_params = (
            self.risk_target,
            self.position_limit,
            self.gross_limit,
            self.risk_aversion,
        )
        if min(positive_params) <= 0 or self.trading_cost < 0:
            raise ValueError(
                "the target, limits and risk aversion must be positive, and the cost not negative"
            )

    @property
    def monthly_variance(self) -> float:
        return self.risk_target**2 / 12


def optimise_weights(candidates: DataFrame, mandate: Mandate) -> DataFrame:
    """Compute the optimal ``weight`` per security and month from ``sector_name``, ``alpha`` and ``variance``.

    Residual violations are removed by scaling weights down, so every constraint holds exactly.
    ``portfolio_vol_pct`` is the month's predicted annualised volatility. Raises if the solver does not converge.
    """
    spark = candidates.sparkSession
    monthly_inputs = sort_array(collect_list(struct("month", "alpha", "variance")))
    security_inputs = materialise(
        candidates.groupBy("security_id", "sector_name").agg(
            monthly_inputs.alias("months")
        )
    )
    optimal_steps = inline(_optimal_weight_path(mandate))

    dual_prices = _compute_frictionless_dual_prices(candidates, mandate)
    for _ in range(_MOST_PASSES):
        weights = security_inputs.join(
            _build_dual_price_maps(spark, dual_prices), "sector_name"
        ).select("security_id", "sector_name", optimal_steps)
        totals = dual_prices.merge(
            _compute_side_totals(weights, mandate), on=_SECTOR_MONTH_KEY
        )
        feasible_scales = _compute_feasible_scales(totals, mandate)
        if _has_converged(totals, feasible_scales, mandate):
            break
        dual_prices = _update_dual_prices(totals, mandate)
    else:
        raise ArithmeticError(
            f"the weights were not optimal after {_MOST_PASSES} passes"
        )

    scales = create_local_df(
        spark,
        feasible_scales.itertuples(index=False),
        "sector_name string, month date, long_scale double, short_scale double, portfolio_vol_pct double",
    )
    return weights.join(scales, _SECTOR_MONTH_KEY).selectExpr(
        "month",
        "security_id",
        "weight * if(weight > 0, long_scale, short_scale) AS weight",
        "portfolio_vol_pct",
    )


def _optimal_weight(
    target_weight: Column, prev_weight: Column, sensitivity: Column, mandate: Mandate
) -> Column:
    """Rebalance to the edge of the no-trade band around the target if outside it, then apply the position limit."""
    return clamp(
        target_weight
        + clamp(prev_weight - target_weight, sensitivity * mandate.trading_cost),
        mandate.position_limit,
    )


def _optimal_weight_path(mandate: Mandate) -> Column:
    """Compute a security's optimal weight in each of its ``months``, given the dual ``prices`` and prior weight."""

    def append_step(path: Column, current: Column) -> Column:
        dual_price = col("prices")[current.month]
        previous = try_element_at(path, lit(-1))
        prev_weight = when(
            add_months(previous.month, 1) == current.month, previous.weight
        ).otherwise(0.0)
        sensitivity = 1 / (dual_price.risk * current.variance)
        target_weight = (current.alpha - dual_price.net) * sensitivity
        step = struct(
            current.month,
            _optimal_weight(target_weight, prev_weight, sensitivity, mandate),
            current.variance,
            current.alpha,
            prev_weight,
            target_weight,
            sensitivity,
        )
        return array_append(path, step.cast(f"struct<{_STEP_SCHEMA}>"))

    return aggregate(
        "months", array().cast(f"array<struct<{_STEP_SCHEMA}>>"), append_step
    )


def _build_dual_price_maps(spark: SparkSession, dual_prices: pd.DataFrame) -> DataFrame:
    """Build one row per sector with a map from month to dual prices."""
    rows = [
        (
            sector,
            [
                (row.month, (row.risk_price, row.net_price))
                for row in group.itertuples()
            ],
        )
        for sector, group in dual_prices.groupby("sector_name")
    ]
    return create_local_df(
        spark,
        rows,
        "sector_name string, prices map<date, struct<risk: double, net: double>>",
    )


def _sum_by_sector_month(
    df: DataFrame, *extra_aggs: Column, **sum_exprs: str
) -> pd.DataFrame:
    sums = [F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()]
    return df.groupBy(_SECTOR_MONTH_KEY).agg(*sums, *extra_aggs).toPandas()


def _compute_frictionless_dual_prices(
    candidates: DataFrame, mandate: Mandate
) -> pd.DataFrame:
    """Compute the dual prices that would be exact without trading costs and position limits."""
    sums = _sum_by_sector_month(
        candidates,
        ones="1 / variance",
        alphas="alpha / variance",
        squares="alpha * alpha / variance",
    )
    net_price = sums.alphas / sums.ones
    signal = (
        (sums.squares - net_price * sums.alphas)
        .groupby(sums.month)
        .transform("sum")
        .clip(lower=1e-12)
    )
    risk_price = np.sqrt(signal / mandate.monthly_variance).clip(
        lower=mandate.risk_aversion
    )
    return sums[_SECTOR_MONTH_KEY].assign(
        net_price=net_price, risk_price=risk_price, risk_streak=0
    )


def _compute_side_totals(weights: DataFrame, mandate: Mandate) -> pd.DataFrame:
    """Aggregate the long and short sides of each sector-month.

    ``gain`` is expected return net of trading costs, relative to a zero position.
    """
    target_weight, prev_weight, sensitivity = map(col, ("ideal", "held", "give"))
    trial_net_weights = [
        F.sum(
            _optimal_weight(
                target_weight - offset * sensitivity, prev_weight, sensitivity, mandate
            )
        )
        for offset in _TRIAL_CHANGES
    ]
    gain = (
        f"alpha * weight - {mandate.trading_cost}D * (abs(weight - held) - abs(held))"
    )
    return _sum_by_sector_month(
        weights,
        array(*trial_net_weights).alias("trial_nets"),
        long="greatest(weight, 0)",
        short="greatest(-weight, 0)",
        long_risk="variance * pow(greatest(weight, 0), 2)",
        short_risk="variance * pow(least(weight, 0), 2)",
        long_gain=f"if(weight > 0, {gain}, 0)",
        short_gain=f"if(weight < 0, {gain}, 0)",
    )


def _has_converged(
    totals: pd.DataFrame, scales: pd.DataFrame, mandate: Mandate
) -> bool:
    def sum_by_month(values: pd.Series) -> pd.Series:
        return values.groupby(totals.month).transform("sum")

    penalties = totals.net_price * (
        totals.long - totals.short
    ) + totals.risk_price / 2 * (totals.long_risk + totals.short_risk)
    risk_budget_term = (
        (totals.risk_price - mandate.risk_aversion) / 2 * mandate.monthly_variance
    )
    upper_bound = (
        sum_by_month(totals.long_gain + totals.short_gain - penalties)
        + risk_budget_term
    )
    # Gains are concave in the weights, so scaling a side down retains at least a proportional share of its gain.
    gain = totals.long_gain * scales.long_scale + totals.short_gain * scales.short_scale
    variance = (
        totals.long_risk * scales.long_scale**2
        + totals.short_risk * scales.short_scale**2
    )
    lower_bound = sum_by_month(gain - mandate.risk_aversion / 2 * variance)
    return bool(
        (upper_bound - lower_bound <= _TOLERANCE * upper_bound + _NEGLIGIBLE_GAIN).all()
    )


def _update_dual_prices(totals: pd.DataFrame, mandate: Mandate) -> pd.DataFrame:
    """Update the dual prices. The risk price is the risk aversion plus a non-negative Lagrange multiplier."""
    variance = (
        (totals.long_risk + totals.short_risk).groupby(totals.month).transform("sum")
    )
    risk_utilisation = np.sqrt(variance / mandate.monthly_variance)
    risk_streak = _update_error_streak(totals.risk_streak, risk_utilisation - 1)
    net_price_steps = [
        np.interp(0, -np.array(net_weights), _TRIAL_CHANGES)
        for net_weights in totals.trial_nets
    ]
    return totals[_SECTOR_MONTH_KEY].assign(
        risk_price=(totals.risk_price * risk_utilisation ** risk_streak.abs()).clip(
            lower=mandate.risk_aversion
        ),
        risk_streak=risk_streak,
        net_price=totals.net_price
        + np.where(
            np.isclose(totals.long, totals.short, atol=1e-12), 0, net_price_steps
        ),
    )


def _update_error_streak(streak: pd.Series, error: pd.Series) -> pd.Series:
    """Update the signed count of consecutive iterations in which the error had the same sign.

    The base step size is exact for unconstrained weights, but too small when position limits and trading
    costs hold many of them fixed. The step size is therefore scaled by the streak length.
    """
    return streak.where(streak * error > 0, 0) + np.sign(error)


def _compute_feasible_scales(totals: pd.DataFrame, mandate: Mandate) -> pd.DataFrame:
    """Compute factors that scale each sector's larger side down to the smaller, then enforce the risk target."""
    matched_exposure = np.minimum(totals.long, totals.short)
    long_scale = (matched_exposure / totals.long).fillna(0)
    short_scale = (matched_exposure / totals.short).fillna(0)
    variance = totals.long_risk * long_scale**2 + totals.short_risk * short_scale**2
    volatility = np.sqrt(variance.groupby(totals.month).transform("sum") * 12)
    risk_scale = np.minimum(mandate.risk_target / volatility, 1)
    return totals[_SECTOR_MONTH_KEY].assign(
        long_scale=long_scale * risk_scale,
        short_scale=short_scale * risk_scale,
        portfolio_vol_pct=volatility * risk_scale * 100,
    )
