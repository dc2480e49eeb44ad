"""Score incoming bars against each security's baseline, before the first-write-wins load makes them permanent.

Each security's typical daily move, high-low range and volume are learned from the store.
Its price level is not, because a split rescales the feed's whole history without making any
bar invalid. A bar's price is instead compared with a centred five-day median.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    min_by,
    sort_array,
    stddev_pop,
    to_date,
    when,
    zeroifnull,
)

from factorsieve.factors.returns import compute_valid_daily_returns
from factorsieve.factors.windows import security_window
from factorsieve.folders import materialise
from factorsieve.functions.conversion import finite_or_null, nan_to_null
from factorsieve.ingest.facts import exceeds, symbol_ids
from factorsieve.ingest.prices import normalise_bars
from factorsieve.maintenance.splits import infer_split_ratio
from factorsieve.sources.market import MarketData
from factorsieve.sources.schemas import DAILY_PRICES, FEED_BARS

# A bar is flagged when any of its metrics reaches this multiple of its baseline.
ANOMALY_SCORE_THRESHOLD = 15.0

_LIKELY_SPLIT = "likely_split"
_PRICE_COLUMNS = ("open", "high", "low", "close")
# Log-scale priors for every security, weighted as _PRIOR_WEIGHT_DAYS days of history. They
# stabilise short histories and keep constant prices from making every move look extreme.
_PRIOR_STATS = {"usual_move": 0.02, "usual_range": 0.03, "volume_spread": 0.5}
_PRIOR_WEIGHT_DAYS = 20
# Cap stored moves and ranges so that bad ticks already in the store do not inflate the baseline.
_MAX_BASELINE_MOVE = 0.2
# Volume is skewed, so excess volume is measured in half standard deviations of log volume.
_VOLUME_SCALE = 0.5
# Rounding noise can put feed prices slightly outside their bar's high-low range.
_PRICE_TOLERANCE_FACTOR = 1.0001


def compute_baseline_stats(prices: DataFrame) -> DataFrame:
    """Compute each security's typical daily move and range, and the mean and standard deviation of its log volume."""

    def shrink_to_prior(name: str, observed: Column, num_days: Column) -> Column:
        blended = (
            zeroifnull(observed) * num_days + _PRIOR_STATS[name] * _PRIOR_WEIGHT_DAYS
        ) / (num_days + _PRIOR_WEIGHT_DAYS)
        return blended.alias(name)

    def estimate_baseline(name: str, magnitude: Column) -> Column:
        capped = when(magnitude > _MAX_BASELINE_MOVE, _MAX_BASELINE_MOVE).otherwise(
            magnitude
        )
        return shrink_to_prior(name, avg(capped), count(magnitude))

    log_volume = log("volume")
    return (
        compute_valid_daily_returns(
            prices.select(
                "security_id",
                "date",
                "adj_close",
                "volume",
                _log_range().alias("range"),
            )
        )
        .groupBy("security_id")
        .agg(
            estimate_baseline("usual_move", F.abs(log1p("daily_return"))),
            estimate_baseline("usual_range", col("range")),
            avg(log_volume).alias("usual_volume"),
            shrink_to_prior("volume_spread", stddev_pop(log_volume), count(log_volume)),
        )
    )


def compute_expected_closes(bars: DataFrame, stored_prices: DataFrame) -> DataFrame:
    """Compute the centred five-day median close and ``next_close`` for each symbol and date in the feed.

    Days without a valid feed close fall back to the stored close, so a single-day batch still has neighbours.
    """
    close = when(finite_or_null("close") > 0, col("close"))
    feed_closes = bars.select("symbol", "date", "seq", close.alias("close"))
    stored_closes = stored_prices.filter("adj_close > 0").select(
        "symbol", "date", col("adj_close").cast("double")
    )
    first_valid_close = min_by("close", when(isnotnull("close"), col("seq")))
    daily_closes = (
        feed_closes.unionByName(stored_closes, allowMissingColumns=True)
        .groupBy("symbol", "date")
        .agg(
            coalesce(first_valid_close, F.max("adj_close")).alias("level"),
            count("seq").alias("deliveries"),
        )
    )
    window = security_window(security="symbol")
    sorted_closes = sort_array(
        array_compact(
            array(*[lag("level", offset).over(window) for offset in range(-2, 3)])
        )
    )
    median = expr(
        "sqrt(get(around, int((size(around) - 1) / 2)) * get(around, int(size(around) / 2)))"
    )
    with_neighbours = daily_closes.withColumns(
        {"around": sorted_closes, "next_close": lead("level").over(window)}
    )
    return with_neighbours.filter("deliveries > 0").select(
        "symbol", "date", median.alias("expected_close"), "next_close"
    )


def compute_bar_features(bars: DataFrame) -> DataFrame:
    """Add each bar's log range, log volume and ``fault``, the first validation rule it fails, if any."""
    open_close = [nan_to_null("open"), nan_to_null("close")]
    high = nan_to_null("high")
    low = nan_to_null("low")
    validation_error = (
        when(isnull("symbol") | isnull("ts"), "missing_key")
        .when(exceeds(DAILY_PRICES), "unstorable")
        .when(least(*map(nan_to_null, _PRICE_COLUMNS)) <= 0, "non_positive_price")
        .when(high < low, "high_below_low")
        .when(
            (greatest(*open_close) > high * _PRICE_TOLERANCE_FACTOR)
            | (least(*open_close) * _PRICE_TOLERANCE_FACTOR < low),
            "outside_range",
        )
        .when(col("volume") < 0, "negative_volume")
    )
    return bars.withColumns(
        {
            "range": _log_range(),
            "log_volume": log(finite_or_null("volume")),
            "fault": validation_error,
        }
    )


def score_bars(
    feed: DataFrame,
    prices: DataFrame,
    securities: DataFrame,
    flag_score: float = ANOMALY_SCORE_THRESHOLD,
) -> DataFrame:
    """Return every feed bar with its price, range and volume scores, their maximum, and a ``reason`` if flagged.

    Invalid bars are flagged regardless of score. Symbols without history use the priors.
    A valid bar whose only irregularity is a price shift that matches a split and does not revert
    the next day gets the reason ``likely_split`` and is not marked as an anomaly.
    """
    ids = symbol_ids(securities)
    bars = normalise_bars(feed)
    # Join baselines at the daily grain, so raw feed rows are never joined on the skew-prone symbol key alone.
    baselines = compute_baseline_stats(prices).join(ids, "security_id")
    daily_baselines = materialise(
        compute_expected_closes(bars, prices.join(ids, "security_id")).join(
            baselines, "symbol", "left"
        )
    )

    def max_log_deviation(*columns: str) -> Column:
        return greatest(
            *[
                F.abs(log(finite_or_null(column) / col("expected_close")))
                for column in columns
            ]
        )

    scores = {
        "price_score": greatest(
            max_log_deviation("open", "close") / col("usual_move"),
            max_log_deviation("high", "low") / expr("usual_move + usual_range"),
        ),
        "range_score": expr("range / usual_range"),
        # This score is signed, because low volume is expected in a bar polled intraday.
        "volume_score": expr("(log_volume - usual_volume) / volume_spread")
        / _VOLUME_SCALE,
    }
    score = col("anomaly_score")
    is_split = (
        isnotnull(infer_split_ratio(finite_or_null("close") / col("expected_close")))
        & (zeroifnull("range_score") < flag_score)
        & (
            zeroifnull(expr("abs(log(try_divide(next_close, close))) / usual_move"))
            < flag_score
        )
    )
    score_reason = (
        when(is_split, _LIKELY_SPLIT)
        .when(score == col("price_score"), "price_spike")
        .when(score == col("range_score"), "wide_range")
        .otherwise("volume_spike")
    )
    reason = coalesce("fault", when(score >= flag_score, score_reason))
    return (
        compute_bar_features(
            feed.withColumns({"date": to_date("ts"), "adj_close": col("close")})
        )
        .join(daily_baselines, ["symbol", "date"], "left")
        .fillna(_PRIOR_STATS)
        .withColumns(scores)
        .withColumn("anomaly_score", greatest(*scores, lit(0.0)))
        .select(
            "seq",
            "symbol",
            "security_id",
            "ts",
            "close",
            "expected_close",
            *scores,
            score,
            reason.alias("reason")
        )
        .withColumn(
            "is_anomaly", isnotnull("reason") & (col("reason") != _LIKELY_SPLIT)
        )
    )


def _log_range() -> Column:
    return F.abs(
        log(finite_or_null(col("high").cast("double")))
        - log(finite_or_null(col("low").cast("double")))
    )


def bar_anomaly_scores(
    spark: SparkSession, data_dir: str, flag_score: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Learn each security's baseline from stored prices, and score incoming bars to flag bad ticks."""
    data = MarketData(spark, data_dir)
    return score_bars(data.read(FEED_BARS), data.prices, data.securities, flag_score)
