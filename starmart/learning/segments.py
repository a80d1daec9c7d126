"""Behavioral customer segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.models.star_schema import StarSchema
from starmart.reports.customers import compute_rfm_metrics
from starmart.storage.namespace import Namespace
from starmart.storage.scratch import materialize

_MEASURES = ("net_revenue", "order_count", "recency_days")


def assign_behavioral_segments(
    orders: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with orders by k-means on standardized log revenue, frequency and recency.

    Segments are numbered from 0 by ascending revenue, so their IDs are comparable across runs.
    """
    customers = materialize(compute_rfm_metrics(orders))
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _MEASURES]
    count, means, stddevs = customers.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if not count:
        return customers.withColumn("cluster_id", F.lit(0))
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = customers.select(
        array_to_vector(F.array(*scaled_features)).alias("features")
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)
    centers = sorted(center.tolist() for center in model.clusterCenters())
    distances = F.array(
        *(_squared_distance(scaled_features, center) for center in centers)
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return customers.withColumn("cluster_id", nearest.cast("int"))


def _squared_distance(point: list[Column], center: list[float]) -> Column:
    return sum(
        (coord - center_coord) ** 2 for coord, center_coord in zip(point, center)
    )


def cluster_customers(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and revenue."""
    return assign_behavioral_segments(
        StarSchema(spark, location, marts=marts)["fct_orders"]
    )
