"""Risk-based portfolio weights: inverse volatility and risk parity."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    max_by,
    size,
    sort_array,
    struct,
)

from factorsieve.conventions import TRADING_DAYS_PER_YEAR
from factorsieve.factors.returns import compute_valid_daily_returns
from factorsieve.factors.volatility import with_price_volatility
from factorsieve.folders import materialise
from factorsieve.functions.dates import month_start
from factorsieve.session import create_local_df
from factorsieve.sources.market import Listings, MarketData

_RISK_PARITY_SCHEMA = "sector_name string, days bigint, weight double, sector_vol_pct double, portfolio_vol_pct double"
# A covariance matrix is treated as singular if its smallest eigenvalue is at most this fraction of its largest.
_SINGULARITY_TOLERANCE = 1e-14
_NEWTON_STEPS = 500
_NEWTON_TOLERANCE = 1e-12


def compute_inverse_volatility_weights(prices: DataFrame) -> DataFrame:
    """Compute monthly weights inversely proportional to 20-day volatility on each security's last row of the month."""
    monthly_vol = materialise(
        with_price_volatility(prices)
        .groupBy(month_start("date").alias("month"), "security_id")
        .agg(max_by("vol_pct", "date").alias("vol_pct"))
        .filter("vol_pct > 0")
    )
    inverse_vol = 1 / col("vol_pct")
    # Small enough to broadcast: one row per calendar month.
    totals = broadcast(
        monthly_vol.groupBy("month").agg(F.sum(inverse_vol).alias("total"))
    )
    return (
        monthly_vol.join(totals, "month")
        .withColumn("weight", inverse_vol / col("total"))
        .drop("total")
    )


def solve_risk_parity_weights(covariance: np.ndarray) -> np.ndarray:
    """Solve for the positive weights that give all assets equal risk contributions.

    Minimises the convex objective ``x'Cx / 2 - sum(log x)`` using the damped Newton method of Spinu (2013).
    """
    x = 1 / np.sqrt(np.diag(covariance) * len(covariance))
    for _ in range(_NEWTON_STEPS):
        gradient = covariance @ x - 1 / x
        step = np.linalg.solve(covariance + np.diag(1 / x**2), gradient)
        decrement = math.sqrt(abs(gradient @ step))
        x = x - step / (1 + decrement)
        # At the minimum every risk contribution is 1, up to floating-point error in the summation.
        rounding_error = len(x) * np.finfo(float).eps * x * (np.abs(covariance) @ x)
        if np.all(
            np.abs(x * (covariance @ x) - 1) <= _NEWTON_TOLERANCE + rounding_error
        ):
            return x / x.sum()
    raise ArithmeticError(
        f"risk contributions were still unequal after {_NEWTON_STEPS} steps"
    )


def compute_sector_risk_parity(prices: DataFrame, listings: Listings) -> DataFrame:
    """Compute sector risk parity weights over the dates on which every sector has a return.

    Returns an empty DataFrame if there is too little data or the covariance matrix is singular.
    """
    spark = prices.sparkSession
    sector_names, returns = _collect_aligned_returns(prices, listings)
    if not sector_names:
        return create_local_df(spark, [], _RISK_PARITY_SCHEMA)
    covariance = np.atleast_2d(np.cov(returns))
    eigenvalues = np.linalg.eigvalsh(covariance)
    if eigenvalues[0] <= eigenvalues[-1] * _SINGULARITY_TOLERANCE:
        return create_local_df(spark, [], _RISK_PARITY_SCHEMA)

    weights = solve_risk_parity_weights(covariance)
    annual_pct_factor = math.sqrt(TRADING_DAYS_PER_YEAR) * 100
    portfolio_vol = math.sqrt(weights @ covariance @ weights) * annual_pct_factor
    sector_stats = zip(
        sector_names, weights, np.sqrt(np.diag(covariance)) * annual_pct_factor
    )
    rows = [
        (name, returns.shape[1], weight, vol, portfolio_vol)
        for name, weight, vol in sector_stats
    ]
    return create_local_df(spark, rows, _RISK_PARITY_SCHEMA)


def _collect_aligned_returns(
    prices: DataFrame, listings: Listings
) -> tuple[list[str], np.ndarray]:
    """Collect the sector names and a sector-by-date matrix of mean returns for dates common to all sectors.

    Nothing is collected unless dates outnumber sectors, as the covariance matrix would be singular.
    The number of trading days therefore bounds both dimensions of the matrix.
    """
    daily_returns = materialise(
        compute_valid_daily_returns(prices)
        .transform(listings.label)
        .groupBy("sector_name", "date")
        .agg(avg("daily_return").alias("value"))
    )
    sector_count = daily_returns.agg(count_distinct("sector_name")).first()[0]
    sector_rows = (
        daily_returns.withColumn("present", count("*").over(Window.partitionBy("date")))
        .filter(col("present") == sector_count)
        .groupBy("sector_name")
        .agg(
            sort_array(collect_list(struct("date", "value")))["value"].alias("returns")
        )
        .filter(size("returns") > sector_count)
        .collect()
    )
    return [row.sector_name for row in sector_rows], np.array(
        [row.returns for row in sector_rows]
    )


def inverse_volatility_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly inverse-volatility portfolio weights."""
    return compute_inverse_volatility_weights(MarketData(spark, data_dir).prices)


def sector_risk_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sector weights such that every sector contributes equally to portfolio risk."""
    data = MarketData(spark, data_dir)
    return compute_sector_risk_parity(data.prices, data.listings)
