"""A live quarterly sales report by nation, with exact distinct counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.amounts import DECIMAL_38_6, total, sum_or_zero
from starmart.functions.dates import order_quarter
from starmart.functions.frames import union_all, drop_null_rows
from starmart.models.facts import line_measures, aggregate_order_totals
from starmart.models.intermediate import with_line_revenue
from starmart.models.star_schema import StarSchema
from starmart.models.summaries import SALES_GRAIN
from starmart.operators.joins import (
    KeyFilter,
    join_dimension,
    skew_safe_join,
    weighted_measure,
)
from starmart.sources.reader import SourceReader
from starmart.sources.schemas import LINEITEM
from starmart.storage.namespace import Namespace
from starmart.storage.table import Partitioning, Table
from starmart.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    read_inbox,
    start_stream,
)
from starmart.streaming.replay import split_by_key_hash, replay

REPORT_TABLE = "live_sales_by_nation_quarter"
COUNTED_KEYS_TABLE = "live_sales_counted_keys"

_YEARLY_PARTITIONING = Partitioning(
    "order_year", "order_quarter", "year(order_quarter)", sorted_by="key"
)
_COUNT_COLUMNS = ("line_count", "order_count", "customer_count")


def add_to_report(namespace: Namespace, location: str, batch: MicroBatch) -> None:
    """Merge a batch of line measures into the report, using orders and customers at ``location``."""
    report_table = namespace.table(REPORT_TABLE)
    if not batch.is_new_to(report_table):
        return
    star_schema = StarSchema(namespace.spark, location)
    order_totals = batch.materialize(aggregate_order_totals(batch.rows))
    orders = KeyFilter(order_totals, "order_key", batch.scratch).narrow(
        star_schema["stg_tpch_orders"]
    )
    headers = orders.select("order_key", "customer_key", order_quarter())
    order_sales = batch.materialize(
        skew_safe_join(headers, order_totals, "order_key", "inner")
    )
    customers = KeyFilter(order_sales, "customer_key", batch.scratch).narrow(
        star_schema["dim_customers"]
    )
    sales = batch.materialize(
        join_dimension(
            order_sales, customers, "customer_key", "nation_name", "region_name"
        )
    )
    partial_aggregates = [
        sales.select(
            *SALES_GRAIN,
            weighted_measure("line_item_count").alias("line_count"),
            weighted_measure("net_revenue").alias("net_revenue"),
            weighted_measure("gross_revenue").alias("gross_revenue"),
        ),
        _record_first_seen_keys(namespace.table(COUNTED_KEYS_TABLE), sales, batch),
        *([report_table.read()] if report_table.exists() else []),
    ]
    grouped = union_all(partial_aggregates).groupBy(*SALES_GRAIN)
    updated_report = grouped.agg(
        *(sum_or_zero(column, "bigint").alias(column) for column in _COUNT_COLUMNS),
        total("net_revenue").alias("net_revenue"),
        total("gross_revenue", DECIMAL_38_6).alias("gross_revenue"),
    )
    report_table.replace(updated_report, properties=batch.stamp)


def _record_first_seen_keys(
    keys_table: Table, sales: DataFrame, batch: MicroBatch
) -> DataFrame:
    """Store order and customer keys that are new to their group and return a count of 1 for each.

    Keys are stored with their batch number, so a replayed batch returns the same counts.
    """
    keys = sales.unpivot(
        list(SALES_GRAIN), ["order_key", "customer_key"], "kind", "key"
    )
    keys = drop_null_rows(keys, "key").distinct()
    year_partitions = _YEARLY_PARTITIONING.values_in(sales)
    if batch.is_new_to(keys_table):
        if keys_table.exists():
            existing_keys = (
                KeyFilter(keys, "key", batch.scratch)
                .narrow(keys_table.read(year_partitions))
                .drop("batch")
            )
            keys = skew_safe_join(
                keys, existing_keys, keys.columns, "anti", match_nulls=True
            )
        tagged_keys = keys.withColumn("batch", F.lit(batch.number).cast("bigint"))
        keys_table.append(tagged_keys, _YEARLY_PARTITIONING, batch.stamp)
    new_keys = keys_table.read(year_partitions).where(F.col("batch") == batch.number)
    return new_keys.selectExpr(
        *SALES_GRAIN,
        "cast(kind = 'order_key' AS bigint) AS order_count",
        "cast(kind = 'customer_key' AS bigint) AS customer_count",
    )


def start_sales_report(
    namespace: Namespace, location: str, inbox: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that aggregates order lines from ``inbox`` into the live report."""
    lines = line_measures(
        with_line_revenue(read_inbox(namespace.spark, inbox, LINEITEM, pace))
    )
    process_batch = partial(add_to_report, namespace, location)
    return start_stream(lines, namespace, "sales_report", process_batch, pace)


def stream_sales_by_nation_quarter(
    spark: SparkSession, location: str, num_batches: int = 2
) -> DataFrame:
    """Build the quarterly report from a stream of lines; orders without lines are excluded."""
    namespace = Namespace.scratch(spark)
    line_batches = split_by_key_hash(
        SourceReader(spark, location).read(LINEITEM), num_batches
    )
    replay(partial(start_sales_report, namespace, location), line_batches)
    return namespace.table(REPORT_TABLE).read()
