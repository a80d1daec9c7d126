"""The line item and order fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.frames import drop_null_rows
from starmart.models.widths import DEFAULT_BIT_WIDTHS
from starmart.operators.joins import skew_safe_join
from starmart.operators.packed import PackedRows
from starmart.storage.table import Partitioning

# Corrections and backfills affect a few recent quarters, so other partitions are never rewritten.
BY_ORDER_QUARTER = Partitioning(
    "order_quarter", "order_date", "trunc(order_date, 'quarter')", sorted_by="order_key"
)

# Range partitioning for tables looked up by order key alone. Keys are sequential, so recent orders
# fall in few partitions. Ranges start 131,072 keys wide and grow to 1/256 of all preceding keys,
# which keeps both the partition count and each partition's share of the data small at any scale.
BY_ORDER_RANGE = Partitioning(
    "order_range",
    "order_key",
    "floor(256 * log1p(greatest(order_key, 0) / (256 * 131072)))",
)

LINE_KEY = ("order_key", "line_number")

ORDER_HEADER = (
    "order_key",
    "customer_key",
    "order_date",
    "order_status",
    "order_priority",
    "clerk_name",
    "total_price",
)

ORDER_MEASURES = {
    "line_item_count": "bigint",
    "total_quantity": "decimal(22,2)",
    "net_revenue": "decimal(36,4)",
    "gross_revenue": "decimal(38,6)",
}


def line_fact(lines_with_orders: DataFrame) -> DataFrame:
    """Return the joined lines unchanged. Materializing them lets readers skip the largest join."""
    return lines_with_orders


def line_measures(priced_lines: DataFrame) -> DataFrame:
    """Select each line's contribution to the order measures, dropping null order keys."""
    return drop_null_rows(priced_lines, "order_key").selectExpr(
        "order_key",
        "1L AS line_item_count",
        "quantity AS total_quantity",
        "net_revenue",
        "gross_revenue",
    )


def aggregate_order_totals(measures: DataFrame) -> DataFrame:
    """Sum ``line_measures`` rows, or partial aggregates of them, per order."""
    return measures.groupBy("order_key").agg(
        *(
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in ORDER_MEASURES.items()
        )
    )


def order_fact(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Join order headers to their line fact totals. Orders without lines get nulls, not 0."""
    headers = PackedRows(
        orders.select(*ORDER_HEADER), DEFAULT_BIT_WIDTHS, ["order_key"]
    )
    totals = PackedRows(
        aggregate_order_totals(line_measures(line_items)),
        DEFAULT_BIT_WIDTHS,
        ["order_key"],
    )
    joined = skew_safe_join(headers.rows, totals.rows.hint("shuffle_hash"), "order_key")
    return totals.unpack(headers.unpack(joined)).select(*ORDER_HEADER, *ORDER_MEASURES)


def order_fact_from_measures(orders: DataFrame, measures: DataFrame) -> DataFrame:
    """Compute the same rows as ``order_fact`` from ``line_measures``, without the line fact.

    Lines are pre-aggregated before the shuffle instead of joined individually. Duplicate order
    headers fan out lines in the line fact, so totals are multiplied by the header count to match.
    """
    header_counts = orders.groupBy("order_key").agg(F.count("*").alias("headers"))
    # A stage boundary lets AQE eliminate the join in the usual case of no duplicate keys.
    duplicate_keys = header_counts.where("headers > 1").hint("rebalance")
    totals = aggregate_order_totals(measures).join(duplicate_keys, "order_key", "left")
    scaled_totals = totals.selectExpr(
        "order_key",
        *(
            f"if(headers IS NULL, {name}, cast({name} * headers AS {data_type})) AS {name}"
            for name, data_type in ORDER_MEASURES.items()
        ),
    )
    return skew_safe_join(orders.select(*ORDER_HEADER), scaled_totals, "order_key")
