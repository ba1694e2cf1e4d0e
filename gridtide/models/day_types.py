"""Cluster daily consumption curves to find day types that the weekday and holiday features miss."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.clock import calendar_field, local_date
from gridtide.operators.frames import extend, project, summarize
from gridtide.operators.lookup import attach
from gridtide.recipe import SERIES_KEY, DEFAULT_FEATURE_CONFIG, FeatureConfig
from gridtide.sources.inputs import read_slots
from gridtide.workspace import run_concurrently, materialize

_HOURS = range(24)
# k-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (42, 43, 44)


def compute_daily_curves(
    slots_df: DataFrame, zone: str = DEFAULT_FEATURE_CONFIG.zone
) -> DataFrame:
    """Return each day's 24 hourly consumption means, normalized by the series mean. Incomplete days are dropped."""
    positive_df = slots_df.filter("consumption_actual > 0")
    localized_df = extend(
        positive_df,
        local_date=local_date("ts", zone),
        hour=calendar_field("ts", "hour", zone),
    )
    means = ", ".join(
        f"avg(consumption_actual) FILTER (WHERE hour = {hour})" for hour in _HOURS
    )
    day_key = [*SERIES_KEY, "local_date"]
    daily_df = summarize(
        localized_df,
        day_key,
        n="count(*)",
        total="sum(consumption_actual)",
        means=f"array({means})",
    )
    series_window = f"OVER (PARTITION BY {', '.join(SERIES_KEY)})"
    with_mean_df = extend(
        daily_df, level=f"sum(total) {series_window} / sum(n) {series_window}"
    )
    complete_df = with_mean_df.filter("forall(means, mean -> mean IS NOT NULL)")
    return project(complete_df, day_key, curve="transform(means, mean -> mean / level)")


def _with_clusters(curves_df: DataFrame, n_clusters: int) -> DataFrame:
    # MLlib fails when asked for more clusters than there are distinct points.
    k = min(n_clusters, curves_df.select("curve").distinct().count())
    if k < 2:
        return extend(curves_df, cluster_no="0")
    vectors = curves_df.withColumn("features", array_to_vector("curve"))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=k, predictionCol="cluster_no", maxIter=50, seed=seed).fit(
            vectors
        )

    models = run_concurrently(curves_df.sparkSession, fit_kmeans, _SEEDS)
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)


def daily_shape_clusters(
    spark: SparkSession,
    source: str,
    n_clusters: int = 4,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Cluster days by consumption curve. ``distance`` is the squared Euclidean distance to the cluster centroid."""
    curves_df = materialize(
        compute_daily_curves(read_slots(spark, source), recipe.zone)
    )
    clustered_df = _with_clusters(curves_df, n_clusters)
    centroid_expr = f"array({', '.join(f'avg(curve[{hour}])' for hour in _HOURS)})"
    joined_df = attach(
        clustered_df,
        summarize(clustered_df, ["cluster_no"], centre=centroid_expr),
        ["cluster_no"],
    )
    distance_expr = " + ".join(
        f"pow(curve[{hour}] - centre[{hour}], 2)" for hour in _HOURS
    )
    return project(
        joined_df, [*curves_df.columns, "cluster_no"], distance=distance_expr
    )
