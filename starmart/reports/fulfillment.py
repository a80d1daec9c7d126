"""Order fulfillment rates and inventory reorder points."""

from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.amounts import coalesce_zero, safe_divide
from starmart.functions.dates import order_quarter
from starmart.functions.frames import drop_null_rows
from starmart.models.star_schema import StarSchema
from starmart.operators.joins import (
    COPIES,
    skew_safe_join,
    weighted_measure,
    with_copies,
)
from starmart.reports.daily import LAST_DAY
from starmart.storage.namespace import Namespace


def compute_fulfillment_rates(
    orders: DataFrame, lines: DataFrame, report_date: date = LAST_DAY
) -> DataFrame:
    """Compute order-level on-time and perfect order rates per priority and quarter.

    An order is complete if all its lines were received by the report date. It is due if it is
    complete or has a line that missed a commit date on or before the report date. Both rates use
    due orders as the denominator. An order is on time if it is complete with no late lines, and
    perfect if it also has no returns. Orders without lines are excluded.
    """
    receipt_date = F.when(F.col("receipt_date") <= report_date, F.col("receipt_date"))
    commit_date = F.col("commit_date")
    is_overdue = F.coalesce(receipt_date > commit_date, commit_date <= report_date)
    delivery_status = lines.groupBy("order_key").agg(
        F.when(F.count(receipt_date) == F.count("*"), F.max(receipt_date)).alias(
            "completed_on"
        ),
        (F.count_if(is_overdue) > 0).alias("late"),
        (F.count_if(F.col("return_flag") == "R") > 0).alias("returned"),
    )
    is_complete = F.col("completed_on").isNotNull()
    due_count = F.count_if(is_complete | F.col("late"))
    is_on_time = is_complete & ~F.col("late")
    enriched = skew_safe_join(orders, delivery_status, "order_key", "inner")
    return enriched.groupBy("order_priority", order_quarter()).agg(
        F.count("*").alias("order_count"),
        due_count.alias("due_orders"),
        F.count("completed_on").alias("complete_orders"),
        safe_divide(F.count_if(is_on_time), due_count).alias("on_time_rate"),
        safe_divide(F.count_if(is_on_time & ~F.col("returned")), due_count).alias(
            "perfect_rate"
        ),
        F.avg(F.datediff("completed_on", "order_date")).alias("avg_days_to_complete"),
    )


def order_fulfillment_by_quarter(
    spark: SparkSession, location: str, report_date: date = LAST_DAY
) -> DataFrame:
    """Report the share of due orders that arrived on time, in full and without a return."""
    star = StarSchema(spark, location)
    return compute_fulfillment_rates(
        star["stg_tpch_orders"], star["stg_tpch_lineitems"], report_date
    )


def compute_reorder_points(
    lines: DataFrame,
    part_suppliers: DataFrame,
    report_date: date = LAST_DAY,
    days: int = 366,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute the stock needed to cover each part's lead time demand at the given service level.

    Demand is the quantity ordered on each of the last ``days`` days, and lead time is the days from
    order to shipment. ``safety_stock`` accounts for the variance of both, assuming they are normal
    and independent. A part with no shipments in the period has a null lead time and reorder point.
    """
    is_in_period = F.col("order_date").between(
        report_date - timedelta(days=days - 1), report_date
    )
    recent_lines = drop_null_rows(with_copies(lines), "part_key").where(
        is_in_period & (F.col("quantity") > 0)
    )
    days_to_ship = F.expr(
        "if(ship_date >= order_date, double(datediff(ship_date, order_date)), NULL)"
    )
    daily_totals = recent_lines.groupBy("part_key", "order_date").agg(
        F.sum(weighted_measure("quantity")).cast("double").alias("units"),
        F.sum(F.when(days_to_ship.isNotNull(), F.col(COPIES))).alias("shipments"),
        F.sum(days_to_ship * F.col(COPIES)).alias("waited"),
        F.sum(days_to_ship * days_to_ship * F.col(COPIES)).alias("waited_squared"),
    )
    moments = daily_totals.groupBy("part_key").agg(
        (F.sum("units") / days).alias("daily_demand"),
        (F.sum(F.pow("units", 2)) / days).alias("demand_squared"),
        F.try_divide(F.sum("waited"), F.sum("shipments")).alias("lead_days"),
        F.try_divide(F.sum("waited_squared"), F.sum("shipments")).alias("lead_squared"),
    )
    demand = F.col("daily_demand")
    lead_time = F.col("lead_days")
    demand_variance = F.greatest(F.col("demand_squared") - demand * demand, F.lit(0.0))
    lead_time_variance = F.greatest(
        F.col("lead_squared") - lead_time * lead_time, F.lit(0.0)
    )
    lead_time_demand_stddev = F.sqrt(
        lead_time * demand_variance + demand * demand * lead_time_variance
    )
    safety_stock = NormalDist().inv_cdf(service_level) * lead_time_demand_stddev
    in_stock_by_part = part_suppliers.where("available_quantity > 0").groupBy(
        "part_key"
    )
    stock = in_stock_by_part.agg(F.sum("available_quantity").alias("stock"))
    reorder_points = moments.join(stock, "part_key", "left").select(
        "part_key",
        demand,
        lead_time,
        safety_stock.alias("safety_stock"),
        (demand * lead_time + safety_stock).alias("reorder_point"),
        coalesce_zero("stock").alias("stock"),
    )
    return reorder_points.withColumn(
        "needs_stock", F.col("stock") < F.col("reorder_point")
    )


def part_reorder_points(
    spark: SparkSession,
    location: str,
    marts: Namespace | None = None,
    report_date: date = LAST_DAY,
    days: int = 366,
    service_level: float = 0.95,
) -> DataFrame:
    """Flag parts whose stock is below the reorder point for the service level (95% by default)."""
    star = StarSchema(spark, location, marts=marts)
    lines = star.weighted_lines("order_date")
    part_suppliers = star["stg_tpch_partsupps"]
    return compute_reorder_points(
        lines, part_suppliers, report_date, days, service_level
    )
