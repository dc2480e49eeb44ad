"""Forecast next month's volatility from that of the last month, quarter and year (after Corsi, 2009)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    log1p,
    stddev_samp,
    when,
)

from factorsieve.factors.returns import compute_valid_daily_returns
from factorsieve.factors.windows import security_window, trailing_window
from factorsieve.folders import materialise
from factorsieve.functions.arithmetic import annualised_pct
from factorsieve.functions.dates import month_start
from factorsieve.models.fitting import fit_linear_score
from factorsieve.sources.market import MarketData

FIRST_FORECAST_MONTH = date(2025, 1, 1)
_MIN_RETURNS = 10
# One feature caps absolute returns at this value, so the model can tell an isolated jump from sustained volatility.
_OUTLIER_RETURN_THRESHOLD = 0.15


def build_volatility_features(prices: DataFrame) -> DataFrame:
    """Build one row per security and month whose previous month has enough returns, with features from earlier months only."""
    capped_abs_return = least(F.abs("daily_return"), lit(_OUTLIER_RETURN_THRESHOLD))
    realised_vol = (
        compute_valid_daily_returns(prices)
        .groupBy("security_id", month_start("date").alias("measured_in"))
        .agg(
            count("*").alias("returns"),
            annualised_pct(stddev_samp("daily_return")).alias("vol_pct"),
            annualised_pct(avg(capped_abs_return)).alias("ordinary_pct"),
        )
        .filter(col("returns") >= _MIN_RETURNS)
    )
    window = security_window("measured_in")
    next_month = add_months("measured_in", 1)
    log_vol = log1p("vol_pct")
    actual_vol = when(
        lead("measured_in").over(window) == next_month, lead("vol_pct").over(window)
    )
    return realised_vol.select(
        "security_id",
        next_month.alias("month"),
        col("vol_pct").alias("previous_vol_pct"),
        actual_vol.alias("actual_vol_pct"),
        log_vol.alias("last_month"),
        log1p("ordinary_pct").alias("last_month_ordinary"),
        avg(log_vol).over(trailing_window(3, "measured_in")).alias("last_quarter"),
        avg(log_vol).over(trailing_window(12, "measured_in")).alias("last_year"),
    )


def forecast_volatility(prices: DataFrame, score_from: date) -> DataFrame:
    """Forecast volatility by regression in log space, which targets the median and so keeps the absolute error low."""
    features = materialise(build_volatility_features(prices))
    is_scored = col("month") >= score_from
    log_forecast = fit_linear_score(
        features.filter(~is_scored & isnotnull("actual_vol_pct")),
        label=log1p("actual_vol_pct"),
        prior={
            "last_month": 0.3,
            "last_month_ordinary": 0.0,
            "last_quarter": 0.2,
            "last_year": 0.5,
        },
    )
    forecast = greatest(expm1(log_forecast), lit(0.0)).alias("forecast_vol_pct")
    return features.filter(is_scored).select(
        "security_id", "month", "previous_vol_pct", "actual_vol_pct", forecast
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, score_from: date = FIRST_FORECAST_MONTH
) -> DataFrame:
    """Train a model and forecast each security's next-month volatility, for volatility targeting."""
    return forecast_volatility(MarketData(spark, data_dir).prices, score_from)
