"""Measure the impact of a change with a row-level diff of a candidate build against production."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.amounts import sum_or_zero
from starmart.functions.frames import union_all
from starmart.functions.threads import parallel_map
from starmart.models.revenue import PROPOSED_MAX_DISCOUNT, RevenueRule
from starmart.models.star_schema import StarSchema
from starmart.models.widths import DEFAULT_BIT_WIDTHS
from starmart.operators.packed import PackedRows
from starmart.plans.build import Build
from starmart.plans.full import build_unchecked
from starmart.storage.namespace import Environment, Namespace

REVENUE_TABLES = ("fct_order_line_items", "fct_orders", "mart_sales_by_nation_quarter")

# Excluded from the diff because they differ between any two builds, regardless of the change.
_AUDIT_COLUMNS = ("created_dttm", "updated_dttm")


def count_row_occurrences(base: DataFrame, candidate: DataFrame) -> DataFrame:
    """Count each distinct row as ``in_base`` and ``in_candidate``, using null-safe equality.

    One aggregation finds the differences in both directions, and duplicates are pre-aggregated
    before the shuffle. Full rows are compared, packed but not hashed. Filter on unequal counts to
    get the rows that changed.
    """
    columns = [column for column in base.columns if column not in _AUDIT_COLUMNS]
    combined = base.selectExpr(*columns, "true AS is_base").unionByName(
        candidate.selectExpr(*columns, "false AS is_base")
    )
    packed = PackedRows(combined, DEFAULT_BIT_WIDTHS)
    counts = packed.rows.groupBy(*packed.rows.drop("is_base").columns).agg(
        F.count_if("is_base").alias("in_base"),
        F.count_if(~F.col("is_base")).alias("in_candidate"),
    )
    return packed.unpack(counts).select(*columns, "in_base", "in_candidate")


def compare_namespaces(
    base: Namespace, candidate: Namespace, tables: Iterable[str] = REVENUE_TABLES
) -> DataFrame:
    """Summarize the differences between two stored builds per table, without modifying either."""
    count_diff = F.col("in_candidate") - F.col("in_base")

    def compare_table(name: str) -> DataFrame:
        counts = count_row_occurrences(
            base.table(name).read(), candidate.table(name).read()
        )
        revenue = F.col("net_revenue") if "net_revenue" in counts.columns else F.lit(0)
        return counts.agg(
            F.lit(name).alias("model"),
            sum_or_zero("in_base", "bigint").alias("base_rows"),
            sum_or_zero("in_candidate", "bigint").alias("candidate_rows"),
            sum_or_zero(F.greatest(-count_diff, F.lit(0)), "bigint").alias(
                "only_in_base"
            ),
            sum_or_zero(F.greatest(count_diff, F.lit(0)), "bigint").alias(
                "only_in_candidate"
            ),
            sum_or_zero(revenue * count_diff).alias("net_revenue_change"),
        )

    return union_all(map(compare_table, tables))


def compare_builds(
    spark: SparkSession,
    location: str,
    environment: Environment | None = None,
    max_discount: Decimal = PROPOSED_MAX_DISCOUNT,
) -> DataFrame:
    """Build the revenue tables with and without a discount cap in parallel, and compare them."""
    environment = environment or Environment.scratch(spark)
    base = environment.namespace("base")
    candidate = environment.namespace("candidate")
    capped_star = StarSchema(spark, location, rule=RevenueRule(max_discount))
    builds = [Build(StarSchema(spark, location), base), Build(capped_star, candidate)]
    parallel_map(spark, lambda build: build_unchecked(build, REVENUE_TABLES), builds)
    return compare_namespaces(base, candidate)
