"""Cluster securities into styles by trend, volatility and liquidity."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    element_at,
    isnotnull,
    lit,
    log,
    map_from_arrays,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from factorsieve.conventions import AS_OF
from factorsieve.factors.returns import compute_valid_daily_returns
from factorsieve.folders import materialise
from factorsieve.functions.dates import subtract_months
from factorsieve.session import map_concurrently
from factorsieve.sources.market import MarketData

STYLE_FEATURES = ("mean_return", "return_stddev", "log_turnover")
_MIN_RETURNS = 60
# K-means can converge to a poor local optimum, so run it once per seed and keep the best fit.
_SEEDS = (7, 8, 9)
# The fraction of securities that must be nearest to their own centroid, and the floating-point tolerance.
_SETTLED_SHARE, _NOISE = 0.99, 1e-12


def build_style_features(prices: DataFrame, start_date: date) -> DataFrame:
    """Compute the style features from ``start_date`` onwards for securities with enough returns and some volume."""
    turnover = when(col("volume") > 0, col("adj_close").cast("double") * col("volume"))
    return (
        compute_valid_daily_returns(prices)
        .filter(col("date") >= start_date)
        .groupBy("security_id")
        .agg(
            F.count("*").alias("returns"),
            avg("daily_return").alias("mean_return"),
            stddev_samp("daily_return").alias("return_stddev"),
            log(avg(turnover)).alias("log_turnover"),
        )
        .filter((col("returns") >= _MIN_RETURNS) & isnotnull("log_turnover"))
        .drop("returns")
    )


def cluster_styles(features: DataFrame, styles: int = 5) -> DataFrame:
    """Add a 1-based ``cluster`` column by running k-means on the standardised features.

    There are fewer than ``styles`` clusters only if there are fewer distinct feature vectors.
    """
    features = materialise(features)
    count, *moments = features.agg(
        F.count("*"), *[struct(avg(c), stddev_pop(c)) for c in STYLE_FEATURES]
    ).first()
    if count == 0:
        return features.withColumn("cluster", lit(None).cast("int"))
    standardised = [
        (col(c) - mean) / stddev if stddev else lit(0.0)
        for c, (mean, stddev) in zip(STYLE_FEATURES, moments)
    ]
    points = features.withColumn("features", array_to_vector(array(*standardised)))

    estimators = [
        KMeans(k=styles, seed=seed, maxIter=200, tol=1e-3, predictionCol="found")
        for seed in _SEEDS
    ]
    models = map_concurrently(
        features.sparkSession, lambda estimator: estimator.fit(points), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    refined, cluster_ids = refine_clusters(
        best_model.transform(points).drop("features"), standardised
    )
    sequential_id = array_position(lit(cluster_ids), col("found")).cast("int")
    clustered = refined.select(*features.columns, sequential_id.alias("cluster"))
    for empty_cluster_id in range(len(cluster_ids) + 1, styles + 1):
        clustered = _reseed_empty_cluster(clustered, empty_cluster_id)
    return clustered


def refine_clusters(
    points: DataFrame, features: list[Column]
) -> tuple[DataFrame, list[int]]:
    """Reassign points to the nearest centroid until nearly all are stable. Return them with the non-empty cluster IDs.

    ``found`` holds each point's cluster ID. Every iteration lowers the total squared distance, so the loop terminates.
    """
    while True:
        centroids = sorted(
            points.groupBy("found").agg(array(*map(avg, features))).collect()
        )
        cluster_ids = [cluster_id for cluster_id, _ in centroids]
        distances = array(
            *[
                sum((feature - mean) ** 2 for feature, mean in zip(features, centroid))
                for _, centroid in centroids
            ]
        )
        assigned_distance = map_from_arrays(lit(cluster_ids), distances)[col("found")]
        if (
            points.agg(
                avg((assigned_distance <= array_min(distances) + _NOISE).cast("int"))
            ).first()[0]
            >= _SETTLED_SHARE
        ):
            return points, cluster_ids
        nearest_index = array_position(distances, array_min(distances)).cast("int")
        points = materialise(
            points.withColumn("found", element_at(lit(cluster_ids), nearest_index))
        )


def _reseed_empty_cluster(clustered: DataFrame, cluster_id: int) -> DataFrame:
    """Reseed an empty cluster with the lexicographically largest point of any cluster with several distinct points."""
    point = array(*STYLE_FEATURES)
    cluster_bounds = clustered.groupBy("cluster").agg(
        F.min(point).alias("lowest"), F.max(point).alias("highest")
    )
    seed_point = (
        cluster_bounds.filter("lowest < highest").agg(F.max("highest")).first()[0]
    )
    if seed_point is None:
        return clustered
    return clustered.withColumn(
        "cluster", when(point == lit(seed_point), cluster_id).otherwise(col("cluster"))
    )


def style_clusters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, styles: int = 5
) -> DataFrame:
    """Cluster securities into styles (five by default) by trend, volatility and liquidity over the past year."""
    return cluster_styles(
        build_style_features(
            MarketData(spark, data_dir).prices, subtract_months(as_of, 12)
        ),
        styles,
    )
