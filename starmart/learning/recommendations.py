"""Recommend parts from the product families that a customer buys from repeatedly.

Families are learned from purchase history. A part's score is its share of the buyers in its family,
times the customer's affinity for that family, plus its share of all buyers. The highest-scoring
parts are at the top of a few popularity rankings, so the exact top N can be found without scoring
each customer against the whole catalog.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.frames import union_all, drop_null_rows
from starmart.learning import DEFAULT_CUTOFF
from starmart.models.star_schema import StarSchema
from starmart.operators.joins import COPIES, skew_safe_join, with_copies
from starmart.operators.ordered import OrderedGroups, top_n_per_group
from starmart.storage.namespace import Namespace
from starmart.storage.scratch import materialize

_PURCHASE_KEY = ["customer_key", "part_key"]

# Candidate ranks are generated in buckets of this size to limit skew from very large customers.
_RANK_BUCKET_SIZE = 1000


def assign_part_families(
    purchases: DataFrame, total_lines: int, iterations: int = 2
) -> DataFrame:
    """Label each part with a ``family``, given each customer's ``lines`` per part.

    Uses label propagation: each part starts in its own family, then customers and parts are
    alternately assigned to the family whose shared line count most exceeds the expected count. See
    Barber, "Modularity and community detection in bipartite networks" (2007).
    """

    def propagate_labels(
        node_key: str, labeled: DataFrame, neighbors: DataFrame
    ) -> DataFrame:
        edge_weights = labeled.groupBy(node_key, "family").agg(
            F.sum("lines").alias("shared")
        )
        volumes = neighbors.groupBy("family").agg(F.sum("own").alias("theirs"))
        candidates = skew_safe_join(
            skew_safe_join(edge_weights, volumes, "family"),
            sum_lines_by(node_key),
            node_key,
        )
        modularity_gain = F.col("shared") - F.col("own") / total_lines * F.col("theirs")
        best_labels = top_n_per_group(
            candidates, [node_key], [modularity_gain.desc(), "family"], 1, "place"
        )
        return materialize(best_labels.select(node_key, "family", "own"))

    def sum_lines_by(key: str) -> DataFrame:
        return purchases.groupBy(key).agg(F.sum("lines").alias("own"))

    parts = sum_lines_by("part_key").withColumn("family", F.col("part_key"))
    labeled = purchases.withColumn("family", F.col("part_key"))
    for _ in range(iterations):
        customers = propagate_labels("customer_key", labeled, parts)
        parts = propagate_labels(
            "part_key", skew_safe_join(purchases, customers, "customer_key"), customers
        )
        labeled = skew_safe_join(purchases, parts, "part_key")
    return parts.drop("own")


def build_part_recommendations(
    lines: DataFrame, cutoff: date = DEFAULT_CUTOFF, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` unpurchased parts for each customer who bought before ``cutoff``."""
    history = drop_null_rows(with_copies(lines), *_PURCHASE_KEY).where(
        F.col("order_date") < cutoff
    )
    purchases = materialize(
        history.groupBy(*_PURCHASE_KEY).agg(F.sum(COPIES).alias("lines"))
    )
    total_buyers, total_lines = (
        n or 1 for n in purchases.agg(F.count("*"), F.sum("lines")).first()
    )
    labeled = skew_safe_join(
        purchases, assign_part_families(purchases, total_lines), "part_key"
    )

    # Rank each part both within its family and across the whole catalog (null ``shelf``).
    scoped_purchases = labeled.withColumn(
        "shelf", F.explode(F.array("family", F.lit(None)))
    )
    candidate_ranks = _generate_candidate_ranks(scoped_purchases, limit)
    retrieved = skew_safe_join(
        candidate_ranks,
        _rank_parts_by_popularity(scoped_purchases),
        ["shelf", "slot"],
        "inner",
        match_nulls=True,
    )
    score = F.col("buyers") * (
        F.col("affinity") / F.col("buyers_total") + 1 / total_buyers
    )
    candidates = (
        union_all([retrieved.select(*_PURCHASE_KEY, score.alias("score")), purchases])
        .groupBy(*_PURCHASE_KEY)
        .agg(F.max("score").alias("score"), F.count("lines").alias("bought"))
        .where("bought = 0")
    )
    recommendations = top_n_per_group(
        candidates, ["customer_key"], [F.desc("score"), "part_key"], limit, "rec_rank"
    )
    return recommendations.select("customer_key", "rec_rank", "part_key", "score")


def _rank_parts_by_popularity(scoped_purchases: DataFrame) -> DataFrame:
    """Rank parts within each ``shelf`` by descending buyer count, as a zero-based ``slot``."""
    popularity = scoped_purchases.groupBy("shelf", "part_key").agg(
        F.count("*").alias("buyers"), F.lit(1).alias("parts")
    )
    groups = OrderedGroups.of(popularity, ["shelf"], [-F.col("buyers"), "part_key"])
    ranked = groups.with_running_totals("parts", "buyers").rows
    return ranked.withColumnRenamed("parts_before", "slot")


def _generate_candidate_ranks(scoped_purchases: DataFrame, limit: int) -> DataFrame:
    """Generate enough ranks per customer and relevant ranking to cover ``limit`` new parts."""
    # A single line item is not enough to establish affinity for a family.
    affinities = (
        scoped_purchases.groupBy("customer_key", "shelf")
        .agg(
            F.expr("if(shelf IS NULL, 0, sum(lines) - 1)").alias("affinity"),
            (F.count("*") + limit).alias("depth"),
        )
        .where("shelf IS NULL OR affinity > 0")
    )
    bucket_starts = F.sequence(F.lit(0), F.col("depth") - 1, F.lit(_RANK_BUCKET_SIZE))
    buckets = affinities.withColumn("start", F.explode(bucket_starts)).hint("rebalance")
    bucket_end = F.least(F.col("start") + _RANK_BUCKET_SIZE, "depth") - 1
    return buckets.withColumn("slot", F.explode(F.sequence("start", bucket_end)))


def recommend_parts(
    spark: SparkSession,
    location: str,
    marts: Namespace | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Recommend ten previously unpurchased parts to each customer."""
    star = StarSchema(spark, location, marts=marts)
    return build_part_recommendations(
        star.weighted_lines("customer_key", "order_date"), cutoff
    )
