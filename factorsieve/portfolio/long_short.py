"""A monthly long-short portfolio based on the composite score.

The portfolio is sector-neutral, which cancels market and sector returns. Risk is therefore predicted
from each security's variance relative to its sector. Securities with similar scores are still
correlated, so the prediction is calibrated to the portfolio's realised volatility in earlier months.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    var_samp,
    zeroifnull,
)

from factorsieve.conventions import TRADING_DAYS_PER_YEAR
from factorsieve.factors.returns import (
    compute_calendar_month_returns,
    compute_valid_daily_returns,
)
from factorsieve.factors.windows import trailing_window
from factorsieve.folders import materialise
from factorsieve.functions.arithmetic import clamp
from factorsieve.functions.dates import month_start
from factorsieve.portfolio.optimiser import Mandate, optimise_weights
from factorsieve.screens.composite import compute_monthly_composite_scores
from factorsieve.sources.market import Listings, MarketData

# Assumed correlation between the score and the next month's returns.
INFORMATION_COEFFICIENT = 0.05

_RISK_LOOKBACK_MONTHS = 6
# Cap on absolute daily returns for risk estimation, as larger ones are mostly unadjusted splits.
_MAX_ABS_RETURN = 0.25
# Floor on a security's annualised volatility relative to its sector.
_MIN_VOLATILITY = 0.10
# Weight of the prior (the uncalibrated prediction) in the calibration, in months of observations.
_PRIOR_MONTHS = 1


def estimate_specific_variances(prices_df: DataFrame, listings: Listings) -> DataFrame:
    """Estimate each security's monthly ``variance`` relative to its sector over a trailing six-month window."""
    returns_df = (
        compute_valid_daily_returns(prices_df)
        .transform(listings.label)
        .select(
            "security_id",
            "sector_name",
            "date",
            clamp("daily_return", _MAX_ABS_RETURN).alias("move"),
        )
    )
    sector_returns_df = materialise(
        returns_df.groupBy("sector_name", "date").agg(avg("move").alias("sector_move"))
    )
    window = trailing_window(_RISK_LOOKBACK_MONTHS, "month")
    annual_variance = (
        F.sum("squares").over(window)
        / F.sum("days").over(window)
        * TRADING_DAYS_PER_YEAR
    )
    return (
        returns_df.join(sector_returns_df, ["sector_name", "date"])
        .groupBy("security_id", "sector_name", month_start("date").alias("month"))
        .agg(
            expr("sum(pow(move - sector_move, 2))").alias("squares"),
            count("*").alias("days"),
        )
        .withColumn("variance", greatest(annual_variance, lit(_MIN_VOLATILITY**2)) / 12)
        .drop("squares", "days")
    )


def compute_expected_returns(
    scores_df: DataFrame, variances_df: DataFrame
) -> DataFrame:
    """Compute ``alpha`` by Grinold's rule: information coefficient * volatility * z-score. Lower scores are better."""
    join_keys = ["security_id", "month"]
    candidates_df = materialise(
        scores_df.select(*join_keys, "composite_score").join(variances_df, join_keys)
    )
    # Small enough to broadcast: one row per calendar month.
    monthly_stats_df = candidates_df.groupBy("month").agg(
        avg("composite_score").alias("typical"),
        stddev_pop("composite_score").alias("spread"),
    )
    alpha = expr(
        "zeroifnull(try_divide(typical - composite_score, spread)) * sqrt(variance)"
    )
    return candidates_df.join(broadcast(monthly_stats_df), "month").select(
        *candidates_df.columns, (alpha * INFORMATION_COEFFICIENT).alias("alpha")
    )


def shift_to_holding_month(positions_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Shift ``month`` forward to the holding month and add that month's return where available."""
    returns_df = compute_calendar_month_returns(prices_df).select(
        "security_id", "month", "monthly_return"
    )
    return positions_df.withColumn("month", add_months("month", 1)).join(
        returns_df, ["security_id", "month"], "left"
    )


def scale_to_mandate(
    weights_df: DataFrame, prices_df: DataFrame, mandate: Mandate
) -> DataFrame:
    """Scale down each month's weights so that calibrated risk and gross exposure are within the mandate.

    ``risk_calibration`` is the ratio of realised to predicted risk over the months completed by then.
    """
    standardised_return = expr(
        "try_divide(sum(weight * monthly_return), max(portfolio_vol_pct) / 100 / sqrt(12))"
    )
    realised_df = (
        shift_to_holding_month(weights_df, prices_df)
        .groupBy("month")
        .agg(standardised_return.alias("outcome"))
    )
    exposure_df = weights_df.groupBy("month").agg(
        F.sum(F.abs("weight")).alias("gross"), F.max("portfolio_vol_pct").alias("vol")
    )
    window = Window.orderBy("month")
    dof = greatest(count("outcome").over(window) - 1, lit(0))
    variance = (_PRIOR_MONTHS + dof * zeroifnull(var_samp("outcome").over(window))) / (
        _PRIOR_MONTHS + dof
    )
    monthly_risk_df = exposure_df.join(realised_df, "month", "left").withColumn(
        "risk_calibration", sqrt(variance)
    )

    risk_pct = col("vol") * col("risk_calibration")
    scale = 1 / greatest(
        lit(1.0),
        risk_pct / 100 / mandate.risk_target,
        col("gross") / mandate.gross_limit,
    )
    # Small enough to broadcast: one row per calendar month.
    scaled_df = weights_df.join(broadcast(monthly_risk_df), "month").withColumns(
        {"weight": col("weight") * scale, "portfolio_vol_pct": risk_pct * scale}
    )
    return scaled_df.select(*weights_df.columns, "risk_calibration")


def with_trades(weights_df: DataFrame) -> DataFrame:
    """Add ``previous_weight`` and ``trade``. A security that leaves the portfolio gets a row for its closing trade."""
    previous_df = weights_df.select(
        add_months("month", 1).alias("month"),
        "security_id",
        col("weight").alias("previous_weight"),
    ).filter("previous_weight != 0")
    # Small enough to broadcast: one row per calendar month.
    risk_cols = ["portfolio_vol_pct", "risk_calibration"]
    monthly_risk_df = broadcast(
        weights_df.groupBy("month").agg(
            *[F.max(column).alias(column) for column in risk_cols]
        )
    )
    return (
        weights_df.drop(*risk_cols)
        .join(previous_df, ["month", "security_id"], "full")
        .fillna(0.0, ["weight", "previous_weight"])
        .withColumn("trade", expr("weight - previous_weight"))
        .join(monthly_risk_df, "month")
    )


def optimised_factor_portfolio(
    spark: SparkSession,
    data_dir: str,
    risk_target: float = Mandate.risk_target,
    position_limit: float = Mandate.position_limit,
    trading_cost: float = Mandate.trading_cost,
    gross_limit: float = Mandate.gross_limit,
) -> DataFrame:
    """Convert composite scores to sector-neutral long and short weights under risk, size and cost limits.

    Each month's weights use only data available at month end and are meant to be held through the next month.
    """
    market = MarketData(spark, data_dir)
    mandate = Mandate(risk_target, position_limit, trading_cost, gross_limit)
    scores_df = compute_monthly_composite_scores(
        market.prices, market.fundamentals, market.estimates
    )
    candidates_df = compute_expected_returns(
        scores_df, estimate_specific_variances(market.prices, market.listings)
    )
    weights_df = materialise(optimise_weights(candidates_df, mandate))
    positions_df = with_trades(
        materialise(scale_to_mandate(weights_df, market.prices, mandate))
    )
    return (
        positions_df.join(
            candidates_df.drop("sector_name"), ["month", "security_id"], "left"
        )
        .transform(market.listings.label)
        .select(
            "month",
            "security_id",
            "ticker",
            "sector_name",
            "composite_score",
            col("alpha").alias("expected_return"),
            (sqrt(col("variance") * 12) * 100).alias("specific_vol_pct"),
            "weight",
            "previous_weight",
            "trade",
            (F.abs("trade") * trading_cost).alias("cost"),
            "portfolio_vol_pct",
            "risk_calibration",
        )
    )
