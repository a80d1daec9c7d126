"""Restate the sales report quarters affected by line corrections."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import order_quarter
from starmart.functions.frames import create_literal_df
from starmart.models.extracts import filter_since_extract
from starmart.models.facts import LINE_KEY, line_measures, order_fact_from_measures
from starmart.models.intermediate import with_line_revenue
from starmart.models.star_schema import StarSchema
from starmart.models.summaries import sales_by_nation_quarter
from starmart.operators.changes import apply_changes, get_latest_changes
from starmart.operators.joins import KeyFilter, skew_safe_join
from starmart.operators.merge import Upsert
from starmart.sources.schemas import LINE_FEED
from starmart.storage.namespace import Namespace
from starmart.storage.table import Partitioning, Table

SALES_REPORT = "mart_sales_by_nation_quarter"

_BY_QUARTER = Partitioning("quarter", "order_quarter", "order_quarter")


def restate_quarters(
    table: Table, star: StarSchema, changes: DataFrame
) -> list[date | None]:
    """Recompute the report for quarters with changed orders and return those quarters.

    ``changes`` is the staged log since the extract. Distinct counts are not additive, so each
    affected quarter is fully recomputed. Orders with a null date are grouped under ``None``.
    """
    orders = star["stg_tpch_orders"]
    changes = filter_since_extract(table, changes)
    latest_changes = get_latest_changes(changes, LINE_KEY)
    changed_orders = skew_safe_join(
        orders, changes.select("order_key").distinct(), "order_key", "semi"
    )
    # Safe to collect: at most one row per calendar quarter.
    quarter_rows = changed_orders.select(order_quarter()).distinct().collect()
    quarters = [row.order_quarter for row in quarter_rows]
    if not quarters:
        return []

    in_affected_quarter = _null_safe_isin(order_quarter(), quarters)
    order_filter = KeyFilter(orders.where(in_affected_quarter), "order_key")
    lines = apply_changes(
        order_filter.narrow(star["stg_tpch_lineitems"]), latest_changes, LINE_KEY
    )
    measures = line_measures(with_line_revenue(lines, star.rule))
    # Include matching headers from other quarters: a duplicate key multiplies an order's measures.
    order_headers = order_filter.narrow(orders).unionByName(
        orders.where("order_key IS NULL")
    )
    order_fact = order_fact_from_measures(order_headers, measures).where(
        in_affected_quarter
    )
    restated = sales_by_nation_quarter(order_fact, star["dim_customers"])
    Upsert(
        table, create_literal_df(star.spark, quarter_rows, "order_quarter date")
    ).commit(restated)
    return quarters


def _null_safe_isin(quarter: Column, quarters: Collection[date | None]) -> Column:
    non_null_quarters = [value for value in quarters if value is not None]
    return F.when(quarter.isNull(), None in quarters).otherwise(
        quarter.isin(non_null_quarters)
    )


def incremental_sales_report(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Apply the line change log to the stored report; ``restated`` flags the replaced rows."""
    star = StarSchema(spark, location)
    table = (namespace or Namespace.scratch(spark)).table(SALES_REPORT)
    if not table.exists():
        table.replace(star[SALES_REPORT], _BY_QUARTER)
    quarters = restate_quarters(table, star, star.sources.staged(LINE_FEED))
    return table.read().withColumn(
        "restated", _null_safe_isin(F.col("order_quarter"), quarters)
    )
