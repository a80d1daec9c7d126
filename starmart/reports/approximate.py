"""Reports that use bounded-size sketches to avoid shuffling an entire fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import order_quarter
from starmart.functions.frames import drop_null_rows
from starmart.models.star_schema import StarSchema
from starmart.operators.joins import COPIES, join_dimension
from starmart.reports.levels import LEVEL_COLUMNS, finest_grain_cell, subtotals_of
from starmart.storage.namespace import Namespace

SKETCH_TABLE = "customer_sketches"

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14

# A KLL sketch of this size takes about 50 KB, with a rank error of about 0.0014 at 99% confidence.
_KLL_SIZE = 2048

# Each task emits one sketch per quarter; merging them is distributed across this many tasks.
_MERGE_FAN_IN = 64

# Number of hash buckets per potential heavy hitter.
_BUCKETS_PER_VALUE = 64


def customer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the customers with orders in each nation and quarter."""
    valid_orders = drop_null_rows(orders, "customer_key")
    enriched = join_dimension(
        valid_orders, customers, "customer_key", "region_name", "nation_name"
    )
    return enriched.groupBy("region_name", "nation_name", order_quarter()).agg(
        F.sum(COPIES).alias("order_rows"),
        F.hll_sketch_agg("customer_key", _HLL_PRECISION).alias("customers"),
    )


def estimate_subtotals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers at all nine rollup levels from ``customer_sketches`` alone."""
    exploded = sketches.select(
        "order_rows", "customers", F.inline(subtotals_of(finest_grain_cell()))
    )
    return exploded.groupBy(*LEVEL_COLUMNS).agg(
        F.sum("order_rows").alias("order_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customer_estimate"),
    )


def approx_customer_rollup(
    spark: SparkSession,
    location: str,
    marts: Namespace | None = None,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Write mergeable customer sketches per nation and quarter, and roll them up to every level."""
    star = StarSchema(spark, location, marts=marts)
    sketches = customer_sketches(star["stg_tpch_orders"], star["dim_customers"])
    table = (namespace or Namespace.scratch(spark)).table(SKETCH_TABLE)
    return estimate_subtotals(table.replace(sketches))


def estimate_revenue_percentiles(lines: DataFrame) -> DataFrame:
    """Estimate quarterly and overall line revenue percentiles from the same KLL sketches."""

    def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("value_count").alias("value_count"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
            F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )

    shard = (F.spark_partition_id() % _MERGE_FAN_IN).alias("shard")
    revenues = drop_null_rows(lines, "net_revenue").select(
        order_quarter(), shard, "net_revenue"
    )
    shard_sketches = revenues.groupBy("order_quarter", "shard").agg(
        F.count("*").alias("value_count"),
        F.min("net_revenue").alias("least"),
        F.max("net_revenue").alias("greatest"),
        F.kll_sketch_agg_double(F.col("net_revenue").cast("double"), _KLL_SIZE).alias(
            "sketch"
        ),
    )
    level_sketches = (
        merge_sketches(shard_sketches, "order_quarter")
        .withColumn("time_level", F.explode(F.array(F.lit("quarter"), F.lit("all"))))
        .withColumn(
            "order_quarter", F.expr("if(time_level = 'quarter', order_quarter, NULL)")
        )
    )
    # Clamp to the group's range: sketches store doubles, so long decimals can round outside it.
    estimates = (
        F.least(
            F.greatest(
                F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).try_cast(
                    "decimal(26,4)"
                ),
                "least",
            ),
            "greatest",
        ).alias(name)
        for name, rank in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items()
    )
    merged = merge_sketches(level_sketches, "time_level", "order_quarter")
    return merged.select("time_level", "order_quarter", "value_count", *estimates)


def approx_line_revenue_percentiles(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Estimate p50, p90 and p99 line revenue within a rank error of 0.005, without sorting."""
    star = StarSchema(spark, location, marts=marts)
    return estimate_revenue_percentiles(star["fct_order_line_items"])


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], k: int = 1000
) -> DataFrame:
    """Find the values that occur in at least ``1/k`` of a column's non-null rows.

    The first pass counts values in a fixed number of hash buckets. At most ``k`` buckets per
    column can reach the threshold, and a second pass counts individual values in those buckets
    only. The counts are exact, and only a small fraction of the distinct values is shuffled.
    """
    unpivoted = drop_null_rows(
        df.unpivot([], list(columns), "column_name", "value"), "value"
    )
    unpivoted = unpivoted.withColumn(
        "bucket", F.pmod(F.xxhash64("value"), F.lit(_BUCKETS_PER_VALUE * k))
    )
    column_total = F.sum("count").over(Window.partitionBy("column_name"))
    bucket_counts = unpivoted.groupBy("column_name", "bucket").count()
    candidates = bucket_counts.withColumn(
        "is_candidate", F.col("count") * k >= column_total
    )
    value_counts = (
        unpivoted.join(
            F.broadcast(candidates.where("is_candidate")),
            ["column_name", "bucket"],
            "left",
        )
        .groupBy(
            "column_name",
            F.when(F.col("is_candidate"), F.col("value")).alias("key_value"),
        )
        .agg(F.count("*").alias("line_estimate"))
        .withColumn(
            "total_lines",
            F.sum("line_estimate").over(Window.partitionBy("column_name")),
        )
    )
    return value_counts.where(
        f"key_value IS NOT NULL AND line_estimate * {k} >= total_lines"
    )


def approx_frequent_keys(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Find the customer, part and supplier keys that occur in at least 0.1% of line fact rows."""
    lines = StarSchema(spark, location, marts=marts)["fct_order_line_items"]
    return find_heavy_hitters(lines, ["customer_key", "part_key", "supplier_key"])
