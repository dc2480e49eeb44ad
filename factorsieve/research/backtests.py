"""Backtests of the composite score, with portfolios formed at month end and held for the following month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from factorsieve.functions.arithmetic import compound_returns
from factorsieve.operators.ordering import ntile, with_rankings
from factorsieve.portfolio.long_short import (
    shift_to_holding_month,
    optimised_factor_portfolio,
)
from factorsieve.portfolio.optimiser import Mandate
from factorsieve.screens.composite import compute_monthly_composite_scores
from factorsieve.sources.market import MarketData


def compute_score_quintile_returns(scores: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute equal-weighted returns by quintile of the previous month's scores, where quintile 1 is the best.

    Quintiles are assigned without look-ahead to which securities still trade; ``priced`` counts those with a return.
    """
    ranked_scores = with_rankings(
        scores.select("security_id", "month", "composite_score"),
        quintile=ntile(5, "composite_score", "security_id", within=["month"]),
    )
    return (
        shift_to_holding_month(ranked_scores, prices)
        .groupBy("month", "quintile")
        .agg(
            count("*").alias("members"),
            count("monthly_return").alias("priced"),
            avg("monthly_return").alias("mean_return"),
        )
        .filter("priced > 0")
        .withColumn(
            "cumulative_return",
            compound_returns(
                "mean_return", Window.partitionBy("quintile").orderBy("month")
            ),
        )
    )


def compute_realised_returns(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute realised monthly portfolio returns, gross and net of the rebalancing ``cost``.

    A position with a missing return contributes zero to the gross return.
    """
    return (
        shift_to_holding_month(positions, prices)
        .groupBy("month")
        .agg(
            F.sum(F.abs("weight")).alias("gross_exposure"),
            F.sum(F.abs("trade")).alias("turnover"),
            F.max("portfolio_vol_pct").alias("predicted_vol_pct"),
            expr("sum(weight * monthly_return)").alias("gross_return"),
            F.sum("cost").alias("cost"),
        )
        .filter("gross_return IS NOT NULL")
        .withColumn("net_return", expr("gross_return - cost"))
        .withColumn(
            "cumulative_return", compound_returns("net_return", Window.orderBy("month"))
        )
        .orderBy("month")
    )


def composite_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the composite ranking by computing each quintile's one-month forward return."""
    data = MarketData(spark, data_dir)
    return compute_score_quintile_returns(
        compute_monthly_composite_scores(
            data.prices, data.fundamentals, data.estimates
        ),
        data.prices,
    )


def factor_portfolio_backtest(
    spark: SparkSession,
    data_dir: str,
    risk_target: float = Mandate.risk_target,
    position_limit: float = Mandate.position_limit,
    trading_cost: float = Mandate.trading_cost,
    gross_limit: float = Mandate.gross_limit,
) -> DataFrame:
    """Backtest the optimised long-short portfolio, reporting exposure, turnover and returns net of costs."""
    data = MarketData(spark, data_dir)
    positions = optimised_factor_portfolio(
        spark, data_dir, risk_target, position_limit, trading_cost, gross_limit
    )
    return compute_realised_returns(positions, data.prices)
