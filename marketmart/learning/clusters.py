"""Cluster symbols by volatility and liquidity using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    stddev_samp,
    struct,
)

from marketmart.analytics.returns import with_returns
from marketmart.learning.store import store_parameters
from marketmart.runtime import materialize
from marketmart.sources.warehouse import Warehouse

MODEL_NAME = "risk_profile_clusters"
MIN_RETURNS = 60
MAX_PASSES = 1000
FEATURES = ("volatility", "liquidity")
CENTROID_SCHEMA = {
    "cluster_id": "int",
    "feature": "string",
    "mean": "double",
    "deviation": "double",
    "centre": "double",
}


def build_risk_profiles(priced_bars: DataFrame) -> DataFrame:
    """Compute each symbol's standard deviation of returns and mean log traded value."""
    traded_value = col("close_price").cast("double") * greatest("volume", lit(0))
    per_symbol = with_returns(priced_bars).groupBy("symbol")
    profiles = per_symbol.agg(
        count("clipped_return").alias("n_returns"),
        stddev_samp("clipped_return").alias("volatility"),
        avg(log1p(traded_value)).alias("liquidity"),
    )
    return profiles.filter(col("n_returns") >= MIN_RETURNS).drop("n_returns")


def cluster_risk_profiles(
    warehouse: Warehouse, priced_bars: DataFrame, n_clusters: int = 6
) -> DataFrame:
    """Fit k-means on standardised profiles, store centroids and scaling, and assign clusters."""
    profiles = materialize(build_risk_profiles(priced_bars))
    moments = profiles.agg(*(struct(avg(c), stddev_pop(c)) for c in FEATURES)).first()
    scaled = [_standardise(name, *scaling) for name, scaling in zip(FEATURES, moments)]
    points = profiles.select(array(*scaled).alias("point"))
    # If there are too few distinct points, use them as the centroids; k-means would reject them.
    centroids = [point for (point,) in points.distinct().take(n_clusters + 1)]
    if len(centroids) > n_clusters:
        features = points.select(array_to_vector(col("point")).alias("features"))
        model = KMeans(k=n_clusters, seed=1, maxIter=MAX_PASSES).fit(features)
        if model.summary.numIter >= MAX_PASSES:
            raise RuntimeError(f"k-means did not converge in {MAX_PASSES} passes")
        centroids = model.clusterCenters()
    rows = [
        (cluster_id, name, *scaling, float(coordinate))
        for cluster_id, centroid in enumerate(sorted(map(tuple, centroids)))
        for name, scaling, coordinate in zip(FEATURES, moments, centroid)
    ]
    return assign_clusters(
        profiles, store_parameters(warehouse, MODEL_NAME, rows, CENTROID_SCHEMA)
    )


def assign_clusters(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each profile the ``cluster_id`` of the nearest stored centroid."""
    distances: dict[int, Column] = {}
    for cluster_id, feature, mean, stddev, coordinate in sorted(centroids.collect()):
        squared_diff = (_standardise(feature, mean, stddev) - coordinate) ** 2
        distances[cluster_id] = squared_diff + distances.get(cluster_id, 0.0)
    distance_array = array(*distances.values()).cast("array<double>")
    nearest = array_position(distance_array, array_min(distance_array)) - 1
    return profiles.withColumn("cluster_id", nearest.cast("int"))


def _standardise(feature: str, mean: float | None, stddev: float | None) -> Column:
    has_variance = stddev is not None and stddev > 1e-12
    return (col(feature) - mean) / stddev if has_variance else lit(0.0)
