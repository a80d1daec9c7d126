"""Market basket analysis. A basket is the set of distinct parts on one order."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.amounts import safe_divide
from starmart.functions.frames import drop_null_rows
from starmart.models.star_schema import StarSchema
from starmart.operators.components import with_components
from starmart.operators.cooccurrence import Baskets
from starmart.operators.joins import skew_safe_join
from starmart.storage.scratch import materialize


def _build_baskets(line_items_df: DataFrame) -> Baskets:
    valid_df = drop_null_rows(line_items_df, "order_key", "part_key")
    return Baskets(valid_df.selectExpr("order_key AS basket", "part_key AS item"))


def _count_frequent_pairs(
    baskets: Baskets, min_orders: int, max_ratio: float = math.inf
) -> DataFrame:
    """Return frequent part pairs with the basket counts of the pair and of each part."""
    pairs_df = baskets.frequent_pairs(min_orders, max_ratio).toDF(
        "part_a", "part_b", "pair_orders"
    )
    part_counts_df = baskets.item_counts()
    for side in ("a", "b"):
        pairs_df = skew_safe_join(
            pairs_df,
            part_counts_df.toDF(f"part_{side}", f"orders_{side}"),
            f"part_{side}",
        )
    return pairs_df


def mine_association_rules(line_items_df: DataFrame, min_orders: int = 3) -> DataFrame:
    """Compute confidence and lift for each part pair found in at least ``min_orders`` baskets."""
    baskets = _build_baskets(line_items_df)
    return _count_frequent_pairs(baskets, min_orders).withColumns(
        {
            "confidence_a_to_b": safe_divide("pair_orders", "orders_a"),
            "confidence_b_to_a": safe_divide("pair_orders", "orders_b"),
            "lift": safe_divide(
                F.col("pair_orders") * float(baskets.count()),
                F.col("orders_a").cast("double") * F.col("orders_b"),
            ),
        }
    )


def parts_bought_together(spark: SparkSession, location: str) -> DataFrame:
    """Return part pairs that co-occur in at least three orders, with confidence and lift."""
    return mine_association_rules(StarSchema(spark, location)["stg_tpch_lineitems"])


def cluster_parts_by_affinity(
    line_items_df: DataFrame, min_orders: int = 3, min_percent: int = 5
) -> DataFrame:
    """Cluster parts into the connected components of the co-purchase graph.

    Two parts share an edge if they co-occur in at least ``min_orders`` baskets and the Jaccard
    similarity of their basket sets is at least ``min_percent`` percent.
    """
    baskets = _build_baskets(line_items_df)
    union_size = F.col("orders_a") + F.col("orders_b") - F.col("pair_orders")
    # Jaccard similarity is at most the smaller basket count divided by the larger one.
    max_ratio = math.ceil(100 / min_percent) if min_percent else math.inf
    pairs_df = _count_frequent_pairs(baskets, min_orders, max_ratio)
    similar_pairs_df = pairs_df.where(
        F.col("pair_orders") * 100 >= union_size * min_percent
    )
    edges_df = materialize(similar_pairs_df.select("part_a", "part_b"))
    endpoints_df = edges_df.select(
        F.explode(F.array("part_a", "part_b")).alias("part_key")
    )
    degrees_df = endpoints_df.groupBy("part_key").agg(F.count("*").alias("link_count"))
    parts_df = (
        baskets.item_counts()
        .selectExpr("item AS part_key")
        .join(degrees_df, "part_key", "left")
    )
    clustered_df = with_components(
        parts_df.fillna({"link_count": 0}), "part_key", edges_df
    )
    return clustered_df.select("part_key", "group_key", "group_size", "link_count")


def part_affinity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Build assortments by clustering parts that are frequently ordered together."""
    return cluster_parts_by_affinity(StarSchema(spark, location)["stg_tpch_lineitems"])
