"""Evaluate models against simple baselines on held-out data and check for target leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, when, xxhash64

from factorsieve.correlation.vectors import build_return_vectors
from factorsieve.models.bad_ticks import bar_anomaly_scores
from factorsieve.models.earnings_beats import (
    FIRST_SCORED_QUARTER,
    earnings_beat_model,
    predict_beats,
)
from factorsieve.models.factor_blend import (
    FIRST_SCORED_MONTH,
    build_blend_features,
    fit_factor_blend,
    learned_composite_score,
)
from factorsieve.models.fitting import fit_linear_score
from factorsieve.models.sectors import classify_sectors, sector_classifier
from factorsieve.models.styles import (
    STYLE_FEATURES,
    cluster_styles,
    refine_clusters,
    style_clusters,
)
from factorsieve.models.volatility import (
    FIRST_FORECAST_MONTH,
    forecast_volatility,
    volatility_forecast,
)
from factorsieve.session import map_concurrently, create_local_df
from factorsieve.sources.market import MarketData
from factorsieve.sources.schemas import FEED_BARS
from tests.support import (
    INF,
    NAN,
    assert_same_table,
    collect_by_key,
    make_close_rows,
    make_listing_tables,
    run_on_markets,
    run_sql,
    run_sql_to_pandas,
    weekdays,
    load_window_returns,
)

SCORED_QUARTERS_SQL = """
SELECT security_id, fiscal_quarter, eps_actual > eps_estimate AS beat,
       (count(*) FILTER (beat) OVER earlier + 1) / (count(beat) OVER earlier + 2) AS baseline
FROM analyst_estimates WHERE eps_estimate IS NOT NULL
WINDOW earlier AS (PARTITION BY security_id ORDER BY fiscal_quarter ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY fiscal_quarter >= DATE '2024-07-01'
"""
FORECAST_MONTHS_SQL = """
WITH measured AS (
    SELECT security_id, date_trunc('month', date)::DATE AS month, stddev(daily_return) * sqrt(252) * 100 AS vol
    FROM {{factors/traded_returns}} GROUP BY ALL HAVING count(*) >= 10
)
SELECT security_id, month, previous_vol_pct, vol AS actual_vol_pct
FROM (SELECT security_id, (month + INTERVAL 1 MONTH)::DATE AS month, vol AS previous_vol_pct FROM measured)
LEFT JOIN measured USING (security_id, month) WHERE month >= DATE '2025-01-01'
"""
SCORED_MONTHS_SQL = """
SELECT security_id, month, momentum, monthly_return AS actual_return FROM {{factors/monthly_momentum}}
WHERE momentum IS NOT NULL AND month >= DATE '2025-01-01'
"""
TRADING_FEATURES_SQL = """
SELECT security_id, avg(daily_return) AS mean_return, stddev(daily_return) AS return_stddev,
       ln(avg(adj_close::DOUBLE * volume) FILTER (volume > 0)) AS log_turnover
FROM {{factors/traded_returns}} WHERE date >= DATE '2024-06-13'
GROUP BY security_id HAVING count(*) >= 60 AND max(volume) > 0
"""
STORED_LABELS_SQL = """
SELECT ticker, nullif(sector_name, 'Unknown') AS sector_name FROM securities LEFT JOIN sectors USING (sector_id)
WHERE security_id IN (SELECT security_id FROM {{correlation/window_returns}}) ORDER BY security_id
"""
ALL_BARS_SQL = "SELECT seq, symbol, ts FROM feed_bars"


@pytest.fixture(scope="module")
def large(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def data(spark, samples) -> MarketData:
    return MarketData(spark, str(samples / "sf0.01"))


@pytest.mark.parametrize(
    ("job", "known_part", "sound"),
    [
        (
            earnings_beat_model,
            f"SELECT * EXCLUDE baseline FROM ({SCORED_QUARTERS_SQL})",
            "0 <= beat_probability <= 1",
        ),
        (volatility_forecast, FORECAST_MONTHS_SQL, "0 <= forecast_vol_pct < inf"),
        (learned_composite_score, SCORED_MONTHS_SQL, "-inf < score < inf"),
        (style_clusters, TRADING_FEATURES_SQL, "1 <= cluster <= 5"),
        (
            sector_classifier,
            STORED_LABELS_SQL,
            "predicted_sector.isin(sector_name.dropna())",
        ),
        (bar_anomaly_scores, ALL_BARS_SQL, "0 <= anomaly_score < inf"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_every_eligible_row_has_valid_prediction(
    spark, markets, job, known_part, sound
):
    for data_dir, actual in run_on_markets(spark, job, markets):
        expected = run_sql(data_dir, known_part)
        assert_same_table(actual.select(expected.column_names), expected, data_dir)
        assert actual.to_pandas().eval(sound).all()


def test_beat_model_outperforms_historical_beat_rate(spark, large):
    scored_pdf = (
        earnings_beat_model(spark, large)
        .toPandas()
        .merge(run_sql_to_pandas(large, SCORED_QUARTERS_SQL))
        .dropna()
    )
    brier_scores = (
        scored_pdf[["beat_probability", "baseline"]]
        .sub(scored_pdf.beat.astype(float), axis=0)
        .pow(2)
        .mean()
    )
    assert len(scored_pdf) > 1000
    assert brier_scores.beat_probability < brier_scores.baseline


def test_volatility_forecast_outperforms_previous_month_baseline(spark, large):
    scored_pdf = volatility_forecast(spark, large).toPandas().dropna()
    mae = (
        scored_pdf[["forecast_vol_pct", "previous_vol_pct"]]
        .sub(scored_pdf.actual_vol_pct, axis=0)
        .abs()
        .mean()
    )
    assert len(scored_pdf) > 1000
    assert mae.forecast_vol_pct < 0.9 * mae.previous_vol_pct


def test_factor_blend_ranks_returns_at_least_as_well_as_momentum(spark, large):
    monthly_groups = (
        learned_composite_score(spark, large).toPandas().dropna().groupby("month")
    )
    rank_corr_sum = sum(
        group[["score", "momentum"]].rank().corrwith(group.actual_return.rank())
        for _, group in monthly_groups
    )
    assert rank_corr_sum.score >= rank_corr_sum.momentum > 0


def test_sector_classifier_outperforms_nearest_neighbour_baseline(spark, large):
    labels = run_sql_to_pandas(large, STORED_LABELS_SQL).sector_name
    correlation = np.corrcoef(load_window_returns(large).values[labels.notna()])
    np.fill_diagonal(correlation, -1)
    known_labels = labels.dropna().values
    scored_pdf = sector_classifier(spark, large).toPandas().dropna()
    assert (scored_pdf.predicted_sector == scored_pdf.sector_name).mean() > (
        known_labels[correlation.argmax(1)] == known_labels
    ).mean()


def replace_with_noise(df, value_col: str, date_col: str, start_date: date):
    """Replace `value_col` with deterministic noise for rows on or after `start_date`."""
    noise = (pmod(xxhash64(*df.columns), lit(97)) + 1).cast(
        df.schema[value_col].dataType
    )
    return df.withColumn(
        value_col, when(col(date_col) >= start_date, noise).otherwise(col(value_col))
    )


def test_beat_probability_ignores_current_and_future_actuals(data):
    quarter = date(2024, 9, 30)
    original, perturbed = (
        predict_beats(estimates_df, FIRST_SCORED_QUARTER)
        .where(col("fiscal_quarter") <= quarter)
        .drop("beat")
        .toArrow()
        for estimates_df in (
            data.estimates,
            replace_with_noise(data.estimates, "eps_actual", "fiscal_quarter", quarter),
        )
    )
    assert_same_table(perturbed, original)


def test_volatility_forecast_ignores_current_and_future_months(data):
    first_month = FIRST_FORECAST_MONTH
    original, perturbed = (
        forecast_volatility(prices_df, first_month)
        .where(col("month") == first_month)
        .drop("actual_vol_pct")
        .toArrow()
        for prices_df in (
            data.prices,
            replace_with_noise(data.prices, "adj_close", "date", first_month),
        )
    )
    assert_same_table(perturbed, original)


def test_factor_blend_ignores_current_month_prices_and_unpublished_quarters(data):
    first_month = FIRST_SCORED_MONTH
    unpublished_from = date(2024, 11, 18)
    perturbed_dfs = (
        replace_with_noise(data.prices, "adj_close", "date", first_month),
        replace_with_noise(
            data.fundamentals, "eps", "fiscal_quarter", unpublished_from
        ),
        replace_with_noise(
            data.estimates, "eps_actual", "fiscal_quarter", unpublished_from
        ),
    )
    original, perturbed = (
        fit_factor_blend(build_blend_features(*dfs), first_month)
        .where(col("month") == first_month)
        .drop("actual_return")
        .toArrow()
        for dfs in ((data.prices, data.fundamentals, data.estimates), perturbed_dfs)
    )
    assert_same_table(perturbed, original)


def test_sector_prediction_ignores_own_label(data):
    securities_df = data.listings.label(build_return_vectors(data.prices))
    ticker = securities_df.agg(F.min("ticker")).first()[0]

    def predict(own_label: str | None) -> str:
        label = when(col("ticker") == ticker, own_label).otherwise(col("sector_name"))
        predictions_df = classify_sectors(
            securities_df.withColumn("sector_name", label), block_rows=6
        )
        return collect_by_key(predictions_df, "ticker", "predicted_sector")[ticker]

    assert (
        len(
            set(
                map_concurrently(
                    data.spark, predict, [None, "Fuels", "Computing", "A sector of one"]
                )
            )
        )
        == 1
    )


def test_sector_prediction_is_null_for_only_labelled_security(spark):
    securities_df = create_local_df(
        spark,
        [("A", "X", [0.1, 0.2, 0.0]), ("B", None, [0.1, 0.0, 0.2])],
        "ticker string, sector_name string, returns array<double>",
    )
    assert collect_by_key(
        classify_sectors(securities_df), "ticker", "predicted_sector"
    ) == {"A": None, "B": "X"}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_style_clusters_are_compact_and_converged(spark, samples, scale):
    styles_pdf = style_clusters(spark, str(samples / scale)).toPandas()
    features = styles_pdf[list(STYLE_FEATURES)]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(styles_pdf.cluster).mean()
    sq_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(styles_pdf)), styles_pdf.cluster - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.99
    assert assigned_sq_distances.sum() <= 0.5 * (scaled_features.values**2).sum()


@pytest.mark.parametrize(
    "levels", [[1.0], [1.0, 2.0, 3.0], [0.0, 1e-9, 2e-9, 3e-9, 1e9]]
)
def test_cluster_count_matches_distinct_feature_vectors(spark, levels):
    feature_rows = [
        (security_id, 0.1, 0.2, level)
        for security_id, level in enumerate(levels + levels[:1] * 50)
    ]
    styles_df = cluster_styles(
        create_local_df(
            spark,
            feature_rows,
            f"security_id bigint, {' double, '.join(STYLE_FEATURES)} double",
        )
    )
    cluster_by_level = collect_by_key(
        styles_df.select("log_turnover", "cluster").distinct(),
        "log_turnover",
        "cluster",
    )
    assert sorted(cluster_by_level.values()) == list(range(1, len(levels) + 1))


def test_flags_injected_bad_ticks_but_not_splits_or_normal_volatility(spark, market):
    days = weekdays("2025-01-01", 160)
    rng = np.random.default_rng(6)
    price_paths = {
        ticker: np.round(100 * np.cumprod(1 + rng.normal(0, daily_vol, len(days))), 2)
        for ticker, daily_vol in (("CALM", 0.005), ("WILD", 0.06))
    }
    # The entire feed history is rescaled by a 10-for-1 split. The anomalies are synthetic.
    bars = [
        dict(zip(FEED_BARS.columns, (ticker, str(day), *[price / 10] * 4, 1000.0)))
        for ticker, closes in price_paths.items()
        for day, price in zip(days, closes)
    ]
    injected_cases = {
        10: ({"close": bars[10]["close"] * 100}, "outside_range"),
        20: ({"high": bars[20]["high"] * 2}, "wide_range"),
        30: ({"volume": 1e6}, "volume_spike"),
        40: ({"low": bars[40]["low"] + 0.01}, "high_below_low"),
        50: ({"close": -1.0}, "non_positive_price"),
        60: ({"open": INF}, "unstorable"),
        70: ({"close": NAN, "low": NAN, "volume": 1.0}, None),
        80: (
            {"high": bars[80]["close"] * 101, "low": bars[80]["close"] * 99},
            "outside_range",
        ),
        90: (
            {"high": bars[90]["close"] * 0.91, "low": bars[90]["close"] * 0.9},
            "outside_range",
        ),
        100: (
            {"open": NAN, "close": NAN, "high": 5000.0, "low": 5000.0},
            "price_spike",
        ),
        110: ({"ts": None}, "missing_key"),
        120: (
            dict.fromkeys(("open", "high", "low", "close"), bars[120]["close"] / 2),
            "price_spike",
        ),
        159: (
            dict.fromkeys(("open", "high", "low", "close"), bars[159]["close"] * 1.25),
            "price_spike",
        ),
        319: (
            dict.fromkeys(("open", "high", "low", "close"), bars[319]["close"] * 1.25),
            None,
        ),
    }
    data_dir = market(
        **make_listing_tables(CALM="X", WILD="X"),
        daily_prices=[
            (security_id, day, price, price, price, price, 1000, price)
            for security_id, closes in enumerate(price_paths.values(), start=1)
            for day, price in zip(days[:150], closes)
        ],
        feed_bars=[
            {**bar, **injected_cases.get(seq, [{}])[0], "seq": seq}
            for seq, bar in enumerate(bars)
        ],
    )
    flagged = collect_by_key(
        bar_anomaly_scores(spark, data_dir).where("is_anomaly"), "seq", "reason"
    )
    assert flagged == {
        seq: reason for seq, (_, reason) in injected_cases.items() if reason
    }


def test_flags_all_100x_closes_with_low_overall_anomaly_rate(spark, large):
    scores_pdf = (
        bar_anomaly_scores(spark, large)
        .select("seq", "is_anomaly")
        .toArrow()
        .to_pandas()
    )
    inflated_closes_pdf = scores_pdf.merge(
        run_sql_to_pandas(
            large,
            "SELECT seq FROM feed_bars WHERE isfinite(close) AND close > 50 * low",
        )
    )
    assert len(inflated_closes_pdf) > 10
    assert inflated_closes_pdf.is_anomaly.all()
    assert scores_pdf.is_anomaly.mean() < 0.005


def test_valid_bar_after_split_is_labelled_but_not_flagged(spark, market):
    *days, today = weekdays("2025-01-01", 30)
    bar = ("A", str(today), 50.0, 50.5, 49.9, 50.2, 1000.0, 1)
    data_dir = market(
        **make_listing_tables(A="X"),
        daily_prices=make_close_rows(1, days, [100] * 29),
        feed_bars=[bar],
    )
    assert collect_by_key(
        bar_anomaly_scores(spark, data_dir), "seq", "reason", "is_anomaly"
    ) == {1: ("likely_split", False)}


@pytest.mark.parametrize("logistic", [False, True])
def test_linear_fit_uses_every_example_and_returns_prior_when_empty(spark, logistic):
    def fit_and_score(*labels: int) -> float:
        train_df = create_local_df(
            spark, [(1.0, label) for label in labels], "x double, label int"
        )
        score_expr = fit_linear_score(train_df, col("label"), {"x": 0.5}, logistic)
        return spark.range(1).selectExpr("1D AS x").select(score_expr).first()[0]

    assert (
        fit_and_score(0)
        < fit_and_score()
        == 0.5
        < fit_and_score(1)
        < fit_and_score(1, 1)
    )


def test_beat_model_trains_on_smallest_sample(spark, samples):
    estimates_df = MarketData(spark, str(samples / "sf0.001")).estimates
    is_first_security = (
        col("security_id") == estimates_df.agg(F.min("security_id")).first()[0]
    )
    perturbed_df = estimates_df.withColumn(
        "eps_actual",
        when(is_first_security, col("eps_estimate")).otherwise(col("eps_actual")),
    )
    other_predictions = (
        predict_beats(df, FIRST_SCORED_QUARTER).where(~is_first_security)
        for df in (estimates_df, perturbed_df)
    )
    original_mean, perturbed_mean = (
        scored_df.agg(avg("beat_probability")).first()[0]
        for scored_df in other_predictions
    )
    assert abs(original_mean - perturbed_mean) > 0.001


def test_refine_clusters_iterates_until_convergence(spark):
    points_df = spark.range(20).selectExpr(
        "id", "double(id + if(id < 10, 0, 100)) AS x", "int(id > 0) AS found"
    )
    converged_df, cluster_ids = refine_clusters(points_df, [col("x")])
    assert cluster_ids == [0, 1]
    assert collect_by_key(converged_df, "id", "found") == {
        point_id: point_id // 10 for point_id in range(20)
    }
