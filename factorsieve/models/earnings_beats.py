"""Predict the probability that a company beats its next earnings estimate."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    expr,
    isnotnull,
    last,
    log,
    zeroifnull,
)

from factorsieve.factors.surprise import normalised_surprise
from factorsieve.factors.windows import security_window
from factorsieve.folders import materialise
from factorsieve.models.fitting import fit_linear_score
from factorsieve.sources.market import MarketData

FIRST_SCORED_QUARTER = date(2024, 7, 1)


def build_beat_features(estimates: DataFrame) -> DataFrame:
    """Build the ``beat`` label for each quarter with an estimate, with features from earlier quarters only."""
    history_window = security_window("fiscal_quarter").rowsBetween(
        Window.unboundedPreceding, -1
    )
    beat_count = count_if("beat").over(history_window)
    non_beat_count = count_if(~col("beat")).over(history_window)
    return (
        estimates.filter("eps_estimate IS NOT NULL")
        .withColumns(
            {"beat": expr("eps_actual > eps_estimate"), "margin": normalised_surprise()}
        )
        .select(
            "security_id",
            "fiscal_quarter",
            "beat",
            log((beat_count + 1) / (non_beat_count + 1)).alias("beat_log_odds"),
            (
                zeroifnull(F.sum("margin").over(history_window))
                / (beat_count + non_beat_count + 2)
            ).alias("usual_margin"),
            zeroifnull(last("margin", ignorenulls=True).over(history_window)).alias(
                "last_margin"
            ),
        )
    )


def predict_beats(estimates: DataFrame, score_from: date) -> DataFrame:
    """Predict beat probabilities with a logistic regression trained on reported quarters before ``score_from``."""
    features = materialise(build_beat_features(estimates))
    is_scored = col("fiscal_quarter") >= score_from
    log_odds = fit_linear_score(
        features.filter(~is_scored & isnotnull("beat")),
        label=col("beat"),
        prior={"beat_log_odds": 1.0, "usual_margin": 0.0, "last_margin": 0.0},
        logistic=True,
    )
    probability = (1 / (1 + exp(-log_odds))).alias("beat_probability")
    return features.filter(is_scored).select(
        "security_id", "fiscal_quarter", "beat", probability
    )


def earnings_beat_model(
    spark: SparkSession, data_dir: str, score_from: date = FIRST_SCORED_QUARTER
) -> DataFrame:
    """Predict each company's probability of beating its next estimate from past earnings surprises."""
    return predict_beats(MarketData(spark, data_dir).estimates, score_from)
