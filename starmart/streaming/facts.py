"""Load the line and order fact tables from streams of order lines and order headers."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.frames import union_all, drop_null_rows
from starmart.models.facts import (
    BY_ORDER_QUARTER,
    BY_ORDER_RANGE,
    ORDER_HEADER,
    ORDER_MEASURES,
    line_measures,
    order_fact_from_measures,
    aggregate_order_totals,
)
from starmart.models.intermediate import with_line_revenue, join_lines_with_orders
from starmart.operators.joins import KeyFilter, skew_safe_join
from starmart.operators.merge import Upsert
from starmart.sources.reader import SourceReader
from starmart.sources.schemas import LINEITEM, ORDERS
from starmart.storage.namespace import Namespace
from starmart.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    read_inbox,
    start_stream,
)
from starmart.streaming.replay import split_by_key_hash, replay

LINE_FACT_TABLE = "live_order_line_items"
ORDER_FACT_TABLE = "live_orders"
LINE_TOTALS_TABLE = "live_order_line_totals"


def append_lines(namespace: Namespace, location: str, batch: MicroBatch) -> None:
    """Enrich a batch of priced lines with the orders at ``location`` and append it idempotently."""
    table = namespace.table(LINE_FACT_TABLE)
    if batch.is_new_to(table):
        orders = SourceReader(batch.rows.sparkSession, location).staged(ORDERS)
        headers = KeyFilter(batch.rows, "order_key", batch.scratch).narrow(orders)
        enriched_lines = join_lines_with_orders(
            batch.rows, headers, datetime.now(timezone.utc)
        )
        table.append(enriched_lines, BY_ORDER_QUARTER, batch.stamp)


def start_line_fact(
    namespace: Namespace, location: str, inbox: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that appends order lines from ``inbox`` to the live line fact table."""
    lines = with_line_revenue(read_inbox(namespace.spark, inbox, LINEITEM, pace))
    process_batch = partial(append_lines, namespace, location)
    return start_stream(lines, namespace, "line_fact", process_batch, pace)


def stream_line_fact(
    spark: SparkSession, location: str, num_batches: int = 2
) -> DataFrame:
    """Load the line fact table from a stream; audit timestamps identify each row's batch."""
    namespace = Namespace.scratch(spark)
    line_batches = split_by_key_hash(
        SourceReader(spark, location).read(LINEITEM), num_batches
    )
    replay(partial(start_line_fact, namespace, location), line_batches)
    return namespace.table(LINE_FACT_TABLE).read()


def assemble_orders(namespace: Namespace, batch: MicroBatch) -> None:
    """Upsert every order that has a header or a line in the batch.

    Lines are aggregated into running totals per order key, even if the header has not arrived yet.
    The order fact is then recomputed for the affected keys from all their headers and those totals.
    """
    fact_table = namespace.table(ORDER_FACT_TABLE)
    totals_table = namespace.table(LINE_TOTALS_TABLE)
    if not batch.is_new_to(fact_table):
        return
    line_totals = aggregate_order_totals(batch.rows.where("NOT is_header")).withColumn(
        "is_header", F.lit(False)
    )
    updates = batch.materialize(union_all([batch.rows.where("is_header"), line_totals]))
    affected_keys = drop_null_rows(updates, "order_key").select("order_key").distinct()
    if batch.is_new_to(totals_table):
        measures = updates.where("NOT is_header").select("order_key", *ORDER_MEASURES)
        upsert = Upsert(totals_table, affected_keys, BY_ORDER_RANGE)
        upsert.commit(aggregate_order_totals(upsert.with_stored(measures)), batch.stamp)
    upsert = Upsert(fact_table, affected_keys, BY_ORDER_RANGE)
    headers = upsert.with_stored(updates.where("is_header").select(*ORDER_HEADER))
    totals = skew_safe_join(
        totals_table.read(BY_ORDER_RANGE.values_in(affected_keys)),
        affected_keys,
        "order_key",
        "semi",
    )
    upsert.commit(order_fact_from_measures(headers, totals), batch.stamp)


def start_order_fact(
    namespace: Namespace, order_inbox: str, line_inbox: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that builds the live order fact from headers and lines in any arrival order."""
    headers = read_inbox(namespace.spark, order_inbox, ORDERS, pace).select(
        *ORDER_HEADER
    )
    lines = line_measures(
        with_line_revenue(read_inbox(namespace.spark, line_inbox, LINEITEM, pace))
    )
    combined = union_all(
        [
            headers.withColumn("is_header", F.lit(True)),
            lines.withColumn("is_header", F.lit(False)),
        ]
    )
    return start_stream(
        combined, namespace, "order_fact", partial(assemble_orders, namespace), pace
    )


def stream_fct_orders(
    spark: SparkSession, location: str, num_batches: int = 2
) -> DataFrame:
    """Load the order fact table from two streams; a header may arrive before or after its lines."""
    namespace = Namespace.scratch(spark)
    reader = SourceReader(spark, location)
    order_batches, line_batches = (
        split_by_key_hash(reader.read(source), num_batches)
        for source in (ORDERS, LINEITEM)
    )
    replay(partial(start_order_fact, namespace), order_batches, line_batches)
    return namespace.table(ORDER_FACT_TABLE).read()
