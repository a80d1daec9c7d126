"""Connected components by star contraction.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration roughly
halves the length of every path and never adds edges. It uses only min aggregations and joins, so
a node's adjacency list is never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import skew_safe_join
from starmart.storage.scratch import materialize, scratch_folder


def with_components(nodes_df: DataFrame, key: str, edges_df: DataFrame) -> DataFrame:
    """Add the component's minimum key (``group_key``) and size (``group_size``) to distinct nodes.

    ``edges_df`` has two columns of node keys; direction and duplicates are ignored. An isolated
    node forms its own component.
    """
    roots_df = find_component_roots(edges_df).toDF(key, "group_key")
    sizes_df = roots_df.groupBy("group_key").agg((F.count("*") + 1).alias("group_size"))
    labeled_df = nodes_df.join(roots_df, key, "left").withColumn(
        "group_key", F.coalesce("group_key", key)
    )
    return skew_safe_join(labeled_df, sizes_df, "group_key").fillna({"group_size": 1})


def find_component_roots(input_edges_df: DataFrame) -> DataFrame:
    """Map each non-root node to its root, the smallest node in its component."""
    spark = input_edges_df.sparkSession
    directed_df = input_edges_df.toDF("a", "b").where("a != b")
    folder = scratch_folder(spark, "edges")
    edges_df = materialize(
        directed_df.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct(),
        folder,
    )
    while not _is_star_forest(edges_df):
        previous_folder = folder
        folder = scratch_folder(spark, "edges")
        edges_df = materialize(_small_star(_large_star(edges_df)), folder)
        previous_folder.discard()
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    grouped_by_node = edges_df.unpivot([], ["high", "low"], "end", "node").groupBy(
        "node"
    )
    degrees_df = grouped_by_node.agg(
        F.count("*").alias("edges"), F.bool_or(F.col("end") == "high").alias("leaf")
    )
    return degrees_df.where("leaf AND edges > 1").isEmpty()


def _get_min_neighbors(edges_df: DataFrame, node_alias: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined_df = skew_safe_join(edges_df, _get_min_neighbors(edges_df, "low"), "low")
    return joined_df.selectExpr("high", "coalesce(smallest, low) AS low").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    joined_df = skew_safe_join(edges_df, _get_min_neighbors(edges_df, "high"), "high")
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()
