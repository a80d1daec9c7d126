"""Billing and revenue reconciliation, and price outlier detection."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.amounts import DECIMAL_38_4, DECIMAL_38_6, sum_or_zero
from starmart.functions.frames import union_all
from starmart.models.star_schema import StarSchema
from starmart.operators.joins import (
    COPIES,
    KeyFilter,
    skew_safe_join,
    weighted_measure,
    with_copies,
)
from starmart.operators.quantiles import exact_percentiles
from starmart.storage.namespace import Namespace
from starmart.storage.scratch import materialize

REVENUE_LAYERS = (
    "int_lineitem_revenue",
    "fct_order_line_items",
    "fct_orders",
    "mart_sales_by_nation_quarter",
)


def find_billing_mismatches(
    orders: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return order fact rows whose billed total does not match their lines' gross revenue."""
    difference = (F.col("total_price") - F.col("gross_revenue")).cast(DECIMAL_38_6)
    finding = (
        F.when(F.col("line_item_count").isNull(), "no_lines")
        .when(difference.isNull(), "no_amount")
        .when(difference > tolerance, "over_billed")
        .when(difference < -tolerance, "under_billed")
    )
    return orders.where(finding.isNotNull()).select(
        "order_key",
        "customer_key",
        "total_price",
        "gross_revenue",
        difference.alias("difference"),
        finding.alias("finding"),
    )


def reconcile_order_totals(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """List orders whose billed total does not match the sum of their lines to within a cent."""
    return find_billing_mismatches(
        StarSchema(spark, location, marts=marts)["fct_orders"]
    )


def revenue_by_layer(star: StarSchema) -> DataFrame:
    """Return each layer's revenue totals and its change in net revenue from the previous layer."""

    def get_weighted_rows(model: str) -> DataFrame:
        is_line_fact = model == "fct_order_line_items"
        return star.weighted_lines() if is_line_fact else with_copies(star[model])

    totals = union_all(
        get_weighted_rows(model).agg(
            F.lit(layer).alias("layer"),
            F.lit(model).alias("model"),
            sum_or_zero(COPIES, "bigint").alias("row_count"),
            sum_or_zero(weighted_measure("net_revenue")).alias("net_revenue"),
            sum_or_zero(weighted_measure("gross_revenue"), DECIMAL_38_6).alias(
                "gross_revenue"
            ),
        )
        for layer, model in enumerate(REVENUE_LAYERS, start=1)
    )
    # The unpartitioned window is safe because its input has only one row per layer.
    net_change = F.col("net_revenue") - F.lag("net_revenue").over(
        Window.orderBy("layer")
    )
    return totals.withColumn("net_change", net_change.cast(DECIMAL_38_4))


def reconcile_revenue_layers(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Reconcile revenue across layers: orphan lines reduce it and duplicate keys inflate it."""
    return revenue_by_layer(StarSchema(spark, location, marts=marts))


def find_price_outliers(lines: DataFrame, factor: int = 3) -> DataFrame:
    """Return lines whose unit price is over ``factor`` times above or below the part's median."""
    # Dividing two amounts gives 15 decimal places, enough for the cast to round correctly.
    unit_price = F.try_divide("extended_price", "quantity").cast("decimal(18,2)")
    unit_prices = lines.where(
        "part_key IS NOT NULL AND quantity > 0 AND extended_price > 0"
    ).select("order_key", "line_number", "part_key", unit_price.alias("unit_price"))
    # Only parts whose max/min price ratio exceeds the factor can have outliers and need a median.
    price_spreads = unit_prices.groupBy("part_key").agg(
        (F.max("unit_price") > F.min("unit_price") * factor).alias("is_wide")
    )
    candidates = materialize(
        KeyFilter(price_spreads.where("is_wide"), "part_key").narrow(unit_prices)
    )
    medians = exact_percentiles(
        candidates, ["part_key"], "unit_price", {"median_price": 50}
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    with_medians = skew_safe_join(
        candidates, medians.drop("value_count"), "part_key", "inner"
    )
    return with_medians.where((price > median * factor) | (price * factor < median))


def price_outlier_lines(spark: SparkSession, location: str) -> DataFrame:
    """Flag likely price typos: unit prices above three times or below a third of the median."""
    return find_price_outliers(StarSchema(spark, location)["stg_tpch_lineitems"])
