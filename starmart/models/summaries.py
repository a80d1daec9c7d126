"""The two summary tables: sales by nation and quarter, and supply by part and nation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.amounts import DECIMAL_38_6, total
from starmart.functions.dates import order_quarter
from starmart.models.widths import DEFAULT_BIT_WIDTHS
from starmart.operators.joins import join_dimension, weighted_measure
from starmart.operators.packed import PackedRows

SALES_GRAIN = ("nation_name", "region_name", "order_quarter")
SUPPLY_GRAIN = (
    "part_key",
    "part_name",
    "brand",
    "part_type",
    "nation_name",
    "region_name",
)

# Width of a key range in bits, which bounds the size of each set of distinct keys.
_RANGE_BITS = 18


def order_and_customer_counts() -> tuple[Column, Column]:
    """Return exact distinct counts of orders and customers.

    Spark shuffles a distinct count by grouping key and value, so large groups cause no skew.
    """
    return (
        F.count_distinct("order_key").alias("order_count"),
        F.count_distinct("customer_key").alias("customer_count"),
    )


def average_order_value() -> Column:
    """Return ``net_revenue / order_count`` to six decimal places; null if there are no orders."""
    return (
        F.try_divide("net_revenue", "order_count")
        .cast(DECIMAL_38_6)
        .alias("avg_order_value")
    )


def sales_by_nation_quarter(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate the order fact by customer nation and quarter.

    Orders without lines are still counted, and those with no matching customer get a null nation.
    Keys for the distinct counts are shuffled as one set per group and key range, not one row each.
    """
    sales = orders.select(
        "order_key", "customer_key", "order_date", "net_revenue", "gross_revenue"
    )
    packed = PackedRows(sales, DEFAULT_BIT_WIDTHS, ["customer_key"])
    customers = customers.hint("shuffle_hash")
    joined = join_dimension(
        packed.rows, customers, "customer_key", "nation_name", "region_name"
    )
    unpivoted = packed.unpack(joined).selectExpr(
        "*", "stack(2, true, order_key, false, customer_key) AS (is_order, key)"
    )
    is_order = F.col("is_order")
    key_range = F.shiftright("key", _RANGE_BITS)
    range_totals = unpivoted.groupBy(
        "nation_name", "region_name", order_quarter(), is_order, key_range
    ).agg(
        F.size(F.collect_set("key")).alias("keys"),
        F.sum(F.when(is_order, weighted_measure("net_revenue"))).alias("net_revenue"),
        F.sum(F.when(is_order, weighted_measure("gross_revenue"))).alias(
            "gross_revenue"
        ),
    )
    totals = range_totals.groupBy(*SALES_GRAIN).agg(
        F.sum(F.when(is_order, F.col("keys"))).alias("order_count"),
        F.sum(F.when(~is_order, F.col("keys"))).alias("customer_count"),
        total("net_revenue").alias("net_revenue"),
        total("gross_revenue", DECIMAL_38_6).alias("gross_revenue"),
    )
    return totals.select("*", average_order_value())


def part_supply_by_nation(offers: DataFrame) -> DataFrame:
    """Aggregate enriched offers by part and supplier nation. The average cost is unweighted."""
    return offers.groupBy(*SUPPLY_GRAIN).agg(
        F.count_distinct("supplier_key").alias("supplier_count"),
        F.sum("available_quantity").alias("total_available_quantity"),
        F.min("supply_cost").alias("min_supply_cost"),
        F.avg("supply_cost").alias("avg_supply_cost"),
        F.max("supply_cost").alias("max_supply_cost"),
    )
