"""Sales reports by geography, segment and time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.amounts import (
    DECIMAL_38_4,
    coalesce_zero,
    safe_divide,
    total,
    sum_or_zero,
)
from starmart.functions.dates import order_quarter, order_year
from starmart.functions.frames import union_all, drop_null_rows
from starmart.models.star_schema import StarSchema
from starmart.models.summaries import average_order_value, order_and_customer_counts
from starmart.operators.calendar import fill_calendar
from starmart.operators.joins import COPIES, join_dimension, weighted_measure
from starmart.operators.quantiles import exact_percentiles
from starmart.reports.levels import LEVEL_COLUMNS, finest_grain_cell, subtotals_of
from starmart.storage.namespace import Namespace
from starmart.storage.scratch import materialize


def aggregate_by_segment_quarter(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate the order fact table by market segment, region and quarter."""
    enriched_orders = join_dimension(
        orders, customers, "customer_key", "market_segment", "region_name"
    )
    totals = enriched_orders.groupBy(
        "market_segment", "region_name", order_quarter()
    ).agg(
        *order_and_customer_counts(),
        total(weighted_measure("net_revenue")).alias("net_revenue"),
    )
    share = _revenue_share("region_name", "order_quarter")
    return totals.select("*", average_order_value(), share.alias("revenue_share"))


def _revenue_share(*partition_cols: str) -> Column:
    return safe_divide(
        "net_revenue", F.sum("net_revenue").over(Window.partitionBy(*partition_cols))
    )


def sales_by_segment_quarter(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Report quarterly sales by segment, with each segment's share of its region's revenue."""
    star = StarSchema(spark, location, marts=marts)
    return aggregate_by_segment_quarter(star["fct_orders"], star["dim_customers"])


def compute_exact_subtotals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up orders to all nine levels, with exact distinct order and customer counts."""
    enriched_orders = join_dimension(
        orders, customers, "customer_key", "nation_name", "region_name"
    )
    projected = enriched_orders.select(
        *("order_key", "customer_key", "region_name", "nation_name", order_quarter()),
        weighted_measure("net_revenue").alias("net_revenue"),
    )
    # Materialize so the three aggregations below don't each recompute the order fact table.
    orders_with_cell = materialize(projected).withColumn("cell", finest_grain_cell())
    cell_revenue = orders_with_cell.groupBy("cell").agg(
        total("net_revenue").alias("net_revenue")
    )
    partial_aggregates = union_all(
        [
            cell_revenue.select(F.array("cell").alias("cells"), "net_revenue"),
            _count_keys_per_cell_set(orders_with_cell, "order_key", "order_count"),
            _count_keys_per_cell_set(
                orders_with_cell, "customer_key", "customer_count"
            ),
        ]
    )
    rollup_groups = F.array_distinct(F.flatten(F.transform("cells", subtotals_of)))
    return (
        partial_aggregates.select("*", F.inline(rollup_groups))
        .groupBy(*LEVEL_COLUMNS)
        .agg(
            sum_or_zero("order_count", "bigint").alias("order_count"),
            sum_or_zero("customer_count", "bigint").alias("customer_count"),
            total("net_revenue").alias("net_revenue"),
        )
    )


def _count_keys_per_cell_set(df: DataFrame, key_col: str, count_col: str) -> DataFrame:
    """Count distinct keys per set of cells; keys with the same set share the same rollup groups.

    Grouping sets would shuffle every key nine times; this shuffles it once. Set size is bounded
    by the number of nations times quarters, regardless of the key's row count.
    """
    by_key = drop_null_rows(df, key_col).groupBy(key_col)
    cell_sets = by_key.agg(F.sort_array(F.collect_set("cell")).alias("cells"))
    return cell_sets.groupBy("cells").agg(F.count("*").alias(count_col))


def sales_rollup(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Roll up sales by geography and time; distinct customers are non-additive across quarters."""
    star = StarSchema(spark, location, marts=marts)
    return compute_exact_subtotals(star["fct_orders"], star["dim_customers"])


def compute_quarterly_growth(quarterly_sales: DataFrame) -> DataFrame:
    """Zero-fill missing quarters and add year-to-date revenue and growth rates."""
    nation_cols = ["nation_name", "region_name"]
    dated_sales = drop_null_rows(quarterly_sales, "order_quarter").select(
        *nation_cols, "order_quarter", "net_revenue"
    )
    gap_filled = fill_calendar(dated_sales, nation_cols, "order_quarter", "3 MONTHS")
    series = gap_filled.withColumn(
        "net_revenue", coalesce_zero("net_revenue", DECIMAL_38_4)
    )
    nation_window = Window.partitionBy(*nation_cols).orderBy("order_quarter")
    ytd_window = Window.partitionBy(*nation_cols, F.year("order_quarter")).orderBy(
        "order_quarter"
    )

    def compute_growth_rate(lag_quarters: int) -> Column:
        prior_revenue = F.lag("net_revenue", lag_quarters).over(nation_window)
        return safe_divide(F.col("net_revenue") - prior_revenue, F.abs(prior_revenue))

    return series.withColumns(
        {
            "ytd_revenue": F.sum("net_revenue").over(ytd_window),
            "quarter_growth": compute_growth_rate(1),
            "year_growth": compute_growth_rate(4),
        }
    )


def sales_growth_by_nation(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Report gap-filled quarterly revenue by nation, with QoQ and YoY growth."""
    return compute_quarterly_growth(
        StarSchema(spark, location, marts=marts)["mart_sales_by_nation_quarter"]
    )


def compute_order_value_distribution(
    orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute exact nearest-rank percentiles of order net revenue by region and year."""
    enriched_orders = join_dimension(
        orders, customers, "customer_key", "region_name"
    ).select("*", order_year())
    percentiles = {"p50": 50, "p90": 90, "p99": 99, "max_value": 100}
    return exact_percentiles(
        enriched_orders,
        ["region_name", "order_year"],
        "net_revenue",
        percentiles,
        COPIES,
    )


def order_value_percentiles(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Report median and upper-percentile order values to complement the average order value."""
    star = StarSchema(spark, location, marts=marts)
    return compute_order_value_distribution(star["fct_orders"], star["dim_customers"])


def compute_trade_flows(
    lines: DataFrame, suppliers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate the line item fact table by supplier nation, customer nation and year."""
    nation = F.col("nation_name")
    with_supplier = join_dimension(
        lines, suppliers, "supplier_key", nation.alias("supplier_nation")
    )
    enriched_lines = join_dimension(
        with_supplier, customers, "customer_key", nation.alias("customer_nation")
    )
    flows = enriched_lines.groupBy(
        "supplier_nation", "customer_nation", order_year()
    ).agg(
        F.sum(COPIES).alias("line_count"),
        total(weighted_measure("net_revenue")).alias("net_revenue"),
    )
    return flows.withColumn(
        "market_share", _revenue_share("customer_nation", "order_year")
    )


def trade_flows_between_nations(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Report yearly revenue between nations, with each supplier nation's market share."""
    star = StarSchema(spark, location, marts=marts)
    lines = star.weighted_lines("customer_key", "order_date")
    return compute_trade_flows(lines, star["dim_suppliers"], star["dim_customers"])
