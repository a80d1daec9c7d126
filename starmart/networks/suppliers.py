"""Supplier network analysis: catalog similarity, PageRank centrality and maximum coverage."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.frames import create_literal_df, drop_null_rows
from starmart.models.offers import OFFER_KEY, aggregate_stock
from starmart.models.star_schema import StarSchema
from starmart.operators.joins import COPIES, skew_safe_join, with_copies
from starmart.operators.similarity import find_similar_sets
from starmart.storage.namespace import Namespace
from starmart.storage.scratch import materialize

_NODE_KEY_COLUMNS = ("supplier_key", "customer_key")

# Iterations between score checkpoints, which bounds recomputation after an executor is lost.
_CHECKPOINT_INTERVAL = 4


def find_similar_suppliers(
    offers_df: DataFrame, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find all pairs of suppliers whose catalogs have at least the given Jaccard similarity."""
    valid_df = drop_null_rows(offers_df, *OFFER_KEY)
    catalogs_df = valid_df.selectExpr("supplier_key AS owner", "part_key AS item")
    return find_similar_sets(catalogs_df.distinct(), threshold).toDF(
        "supplier_a", "supplier_b", "parts_a", "parts_b", "shared_parts", "similarity"
    )


def similar_supplier_catalogs(spark: SparkSession, location: str) -> DataFrame:
    """Find potential substitute suppliers: pairs that share at least half their combined parts."""
    return find_similar_suppliers(StarSchema(spark, location)["stg_tpch_partsupps"])


def compute_supplier_pagerank(
    line_items_df: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the customer-supplier graph, with edges weighted by line item count.

    The graph is bipartite, so the final supplier scores depend on the customer scores from the
    previous iteration, which depend on the supplier scores before that, and so on. Each iteration
    therefore computes only one side, which halves the work.
    """
    grouped_by_edge = drop_null_rows(
        with_copies(line_items_df), *_NODE_KEY_COLUMNS
    ).groupBy(*_NODE_KEY_COLUMNS)
    edges_df = materialize(grouped_by_edge.agg(F.sum(COPIES).alias("weight")))
    grouped_by_node = edges_df.unpivot(
        "weight", list(_NODE_KEY_COLUMNS), "side", "key"
    ).groupBy("side", "key")
    nodes_df = materialize(
        grouped_by_node.agg(
            F.sum("weight").alias("strength"), F.count("*").alias("degree")
        )
    )
    initial_score = 1 / max(nodes_df.count(), 1)
    initial_side = _NODE_KEY_COLUMNS[iterations % 2]
    src_nodes_df = nodes_df.where(F.col("side") == initial_side).withColumnRenamed(
        "key", initial_side
    )
    scores_df = src_nodes_df.withColumn("score", F.lit(initial_score))
    for iterations_left in reversed(range(iterations)):
        dst_key = _NODE_KEY_COLUMNS[iterations_left % 2]
        src_key = _NODE_KEY_COLUMNS[1 - iterations_left % 2]
        contributions_df = scores_df.selectExpr(
            src_key, "score / strength AS per_weight"
        )
        incoming_score = F.sum(F.col("per_weight") * F.col("weight"))
        scores_df = (
            skew_safe_join(edges_df, contributions_df, src_key)
            .groupBy(dst_key)
            .agg(
                F.sum("weight").alias("strength"),
                F.count("*").alias("degree"),
                ((1 - damping) * initial_score + damping * incoming_score).alias(
                    "score"
                ),
            )
        )
        if iterations_left and iterations_left % _CHECKPOINT_INTERVAL == 0:
            scores_df = materialize(scores_df)
    return scores_df.selectExpr("supplier_key", "degree AS customer_count", "score")


def supplier_influence_rank(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Score each supplier's centrality in the customer-supplier purchase graph."""
    star_schema = StarSchema(spark, location, marts=marts)
    return compute_supplier_pagerank(star_schema.weighted_lines("customer_key"))


def greedy_max_coverage(offers_df: DataFrame, limit: int = 10) -> DataFrame:
    """Greedily select suppliers, each adding the most in-stock parts not yet covered.

    Each selection is one distributed count that collects only the top row. A supplier's marginal
    gain cannot exceed its catalog size, so only suppliers with at least ``size_threshold`` parts
    are candidates. If the best gain reaches the threshold, it is the best across all suppliers;
    otherwise the threshold is lowered and the selection is retried.
    """
    coverage_df = materialize(aggregate_stock(offers_df).select(*OFFER_KEY))
    total_parts = coverage_df.select("part_key").distinct().count()
    catalog_sizes_df = coverage_df.groupBy("supplier_key").count()
    sort_order = (F.desc("count"), "supplier_key")

    def get_candidate_offers(min_size: int) -> DataFrame:
        eligible_df = catalog_sizes_df.where(F.col("count") >= min_size)
        return materialize(
            skew_safe_join(coverage_df, eligible_df, "supplier_key", "semi")
        )

    size_threshold = (
        min(
            (size for _, size in catalog_sizes_df.orderBy(*sort_order).take(limit)),
            default=0,
        )
        // 2
    )
    candidates_df = get_candidate_offers(size_threshold)
    result_rows = []
    selected_keys = []
    covered_parts = 0
    while len(result_rows) < limit and covered_parts < total_parts:
        covered_df = candidates_df.where(
            F.col("supplier_key").isin(selected_keys)
        ).select("part_key")
        gains_df = (
            skew_safe_join(candidates_df, covered_df, "part_key", "anti")
            .groupBy("supplier_key")
            .count()
        )
        supplier_key, new_parts = gains_df.orderBy(*sort_order).first() or (None, 0)
        if new_parts < size_threshold:
            size_threshold = new_parts // 2
            candidates_df = get_candidate_offers(size_threshold)
            continue
        selected_keys.append(supplier_key)
        covered_parts += new_parts
        result_rows.append(
            (
                len(selected_keys),
                supplier_key,
                new_parts,
                covered_parts,
                covered_parts / total_parts,
            )
        )
    return create_literal_df(
        offers_df.sparkSession,
        result_rows,
        "pick_number int, supplier_key bigint, new_parts bigint, covered_parts bigint,"
        " covered_share double",
    )


def supplier_shortlist(spark: SparkSession, location: str) -> DataFrame:
    """Greedily select up to ten suppliers by part coverage, to consolidate purchasing."""
    return greedy_max_coverage(StarSchema(spark, location)["stg_tpch_partsupps"])
