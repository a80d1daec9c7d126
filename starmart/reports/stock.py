"""Inventory reports: supply concentration, stock cover, allocation and local supply coverage."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.amounts import (
    DECIMAL_38_2,
    coalesce_zero,
    safe_divide,
    sum_or_zero,
)
from starmart.functions.frames import union_all, drop_null_rows
from starmart.models.offers import OFFER_KEY, filter_deliverable_offers, aggregate_stock
from starmart.models.star_schema import StarSchema
from starmart.operators.joins import join_dimension, skew_safe_join, weighted_measure
from starmart.operators.ordered import OrderedGroups
from starmart.reports.daily import LAST_DAY
from starmart.storage.namespace import Namespace


def compute_stock_concentration(
    parts: DataFrame, offers: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute each catalog part's stock concentration across suppliers and supplier nations.

    ``concentration`` is the Herfindahl index: the sum of the suppliers' squared shares.
    """
    supplier_stock = aggregate_stock(offers)
    stock_stats = supplier_stock.groupBy("part_key").agg(
        F.count("*").alias("supplier_count"),
        F.sum("stock").alias("total_stock"),
        F.min(F.struct(-F.col("stock"), "supplier_key"))["supplier_key"].alias(
            "top_supplier_key"
        ),
        safe_divide(F.sum(F.pow("stock", 2)), F.pow(F.sum("stock"), 2)).alias(
            "concentration"
        ),
    )
    supplier_nations = suppliers.select("supplier_key", "nation_key").distinct()
    nation_counts = (
        skew_safe_join(supplier_stock, supplier_nations, "supplier_key", "inner")
        .groupBy("part_key")
        .agg(F.count_distinct("nation_key").alias("nation_count"))
    )
    part_keys = drop_null_rows(parts, "part_key").select("part_key").distinct()
    joined = part_keys.join(stock_stats, "part_key", "left").join(
        nation_counts, "part_key", "left"
    )
    count_exprs = (
        coalesce_zero(name).alias(name)
        for name in ("supplier_count", "nation_count", "total_stock")
    )
    risk = (
        F.when(F.col("supplier_count") == 0, "no_stock")
        .when(F.col("supplier_count") == 1, "single_supplier")
        .when(F.col("nation_count") <= 1, "single_nation")
        .otherwise("spread")
    )
    part_metrics = joined.select(
        "part_key", *count_exprs, "top_supplier_key", "concentration"
    )
    return part_metrics.withColumn("risk", risk)


def supply_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Flag catalog parts that are out of stock or depend on a single supplier or nation."""
    star = StarSchema(spark, location)
    return compute_stock_concentration(
        star["stg_tpch_parts"], star["stg_tpch_partsupps"], star["stg_tpch_suppliers"]
    )


def compute_stock_cover(
    offers: DataFrame, lines: DataFrame, report_date: date = LAST_DAY, days: int = 366
) -> DataFrame:
    """Compare each part's stock with its open demand and shipments in the last ``days`` days."""
    quantity = F.when(F.col("quantity") > 0, F.col("quantity"))
    is_recent = F.col("ship_date").between(
        report_date - timedelta(days=days - 1), report_date
    )
    supply = offers.selectExpr("part_key", "greatest(available_quantity, 0) AS stock")
    demand = lines.select(
        "part_key",
        F.when(F.col("line_status") == "O", quantity).alias("open_quantity"),
        F.when(is_recent, quantity).alias("shipped_quantity"),
    )
    by_part = drop_null_rows(union_all([supply, demand]), "part_key").groupBy(
        "part_key"
    )
    totals = by_part.agg(
        sum_or_zero("stock", "bigint").alias("stock"),
        sum_or_zero("open_quantity", DECIMAL_38_2).alias("open_quantity"),
        sum_or_zero("shipped_quantity", DECIMAL_38_2).alias("shipped_quantity"),
    )
    net_stock = F.col("stock") - F.col("open_quantity")
    return totals.withColumns(
        {
            "shortfall": F.greatest(-net_stock, F.lit(0)).cast(DECIMAL_38_2),
            "days_of_cover": safe_divide(
                F.greatest(net_stock, F.lit(0)) * days, "shipped_quantity"
            ),
            "is_idle": F.expr(
                "stock > 0 AND open_quantity = 0 AND shipped_quantity = 0"
            ),
        }
    )


def stock_cover_by_part(
    spark: SparkSession, location: str, report_date: date = LAST_DAY, days: int = 366
) -> DataFrame:
    """Report shortfalls, idle stock and days of cover (net of open demand) by part."""
    star = StarSchema(spark, location)
    return compute_stock_cover(
        star["stg_tpch_partsupps"], star["stg_tpch_lineitems"], report_date, days
    )


def allocate_stock(offers: DataFrame, lines: DataFrame) -> DataFrame:
    """Allocate stock to open orders per part and supplier, earliest commit date first.

    Each order is filled from the stock left after all preceding demand. This needs only a running
    total, so even a large backlog does not have to be scanned in a single task.
    """
    allocation_key = [*OFFER_KEY, "order_key"]
    open_lines = drop_null_rows(lines, *allocation_key).where(
        "line_status = 'O' AND quantity > 0"
    )
    demand = open_lines.groupBy(*allocation_key).agg(
        F.min("commit_date").alias("due_date"), F.sum("quantity").alias("wanted")
    )
    ordered_demand = OrderedGroups.of(
        demand, OFFER_KEY, [F.isnull("due_date"), "due_date", "order_key"]
    )
    joined = skew_safe_join(
        ordered_demand.with_running_totals("wanted").rows,
        aggregate_stock(offers),
        OFFER_KEY,
    )
    remaining_stock = F.greatest(F.col("stock") - F.col("wanted_before"), F.lit(0))
    allocated = F.least("wanted", remaining_stock)
    return joined.select(
        *allocation_key,
        "due_date",
        F.col("wanted").cast(DECIMAL_38_2).alias("open_quantity"),
        allocated.cast(DECIMAL_38_2).alias("allocated_quantity"),
        (F.col("wanted") - allocated).cast(DECIMAL_38_2).alias("short_quantity"),
    )


def allocate_stock_to_open_lines(spark: SparkSession, location: str) -> DataFrame:
    """Allocate each supplier's stock to open orders and report any shortfall."""
    star = StarSchema(spark, location)
    return allocate_stock(star["stg_tpch_partsupps"], star["stg_tpch_lineitems"])


def compute_local_coverage(
    lines: DataFrame, customers: DataFrame, enriched_offers: DataFrame
) -> DataFrame:
    """Compare each nation's demand per part with the offers from its domestic suppliers."""
    market_key = ["part_key", "nation_name"]
    enriched_lines = join_dimension(
        lines.where("quantity > 0"), customers, "customer_key", "nation_name"
    )
    demand = drop_null_rows(enriched_lines, *market_key).groupBy(*market_key)
    supply = filter_deliverable_offers(enriched_offers).groupBy(*market_key)
    joined = demand.agg(F.sum(weighted_measure("quantity")).alias("units")).join(
        supply.agg(F.min("supply_cost").alias("cost")), market_key, "left"
    )
    local_units = F.when(F.col("cost").isNotNull(), F.col("units"))
    totals = joined.groupBy("nation_name").agg(
        F.count("*").alias("part_count"),
        F.count("cost").alias("local_part_count"),
        sum_or_zero("units", DECIMAL_38_2).alias("total_quantity"),
        sum_or_zero(local_units, DECIMAL_38_2).alias("local_quantity"),
        sum_or_zero(F.col("units") * F.col("cost")).alias("local_cost"),
    )
    return totals.withColumn(
        "local_share", safe_divide("local_quantity", "total_quantity")
    )


def local_supply_coverage(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Report the share of each nation's demand that is for parts stocked by domestic suppliers."""
    star = StarSchema(spark, location, marts=marts)
    lines = star.weighted_lines("customer_key")
    return compute_local_coverage(lines, star["dim_customers"], star.enriched_offers())
