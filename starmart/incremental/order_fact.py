"""Update the order fact table from batches of line changes that may arrive out of order."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import midnight_utc
from starmart.models.extracts import filter_since_extract
from starmart.models.facts import (
    BY_ORDER_RANGE,
    LINE_KEY,
    line_measures,
    order_fact_from_measures,
)
from starmart.models.intermediate import with_line_revenue
from starmart.models.star_schema import StarSchema
from starmart.operators.changes import apply_changes, get_latest_changes
from starmart.operators.joins import KeyFilter
from starmart.operators.merge import Upsert
from starmart.plans.build import Build
from starmart.sources.schemas import LINE_FEED
from starmart.storage.namespace import Namespace

ORDER_FACT = "fct_orders"
APPLIED_CHANGES = "applied_line_changes"


def apply_line_batch(
    star: StarSchema, namespace: Namespace, batch: DataFrame
) -> DataFrame:
    """Recompute the orders affected by a batch of staged line changes and return the table.

    A state table holds the latest change per line, including tombstones, so a late-arriving older
    change cannot overwrite a newer one or restore a deleted line. Orders are recomputed from this
    state rather than adjusted by deltas, so it is safe to replay or retry a batch.

    The state table is tied to one load of the fact table and is reset when a build replaces that
    table. Changes that predate that build's extract are ignored.
    """
    fact_table = namespace.table(ORDER_FACT)
    state_table = namespace.table(APPLIED_CHANGES)
    batch = filter_since_extract(fact_table, batch)
    properties = {"fact_load": fact_table.version().load}
    order_filter = KeyFilter(batch, "order_key")
    state_upsert = Upsert(
        state_table,
        order_filter.keys,
        BY_ORDER_RANGE,
        anew=state_table.properties() != properties,
    )
    applied_changes = state_upsert.commit(
        get_latest_changes(state_upsert.with_stored(batch), LINE_KEY), properties
    )
    source_lines = order_filter.narrow(star["stg_tpch_lineitems"])
    lines = with_line_revenue(
        apply_changes(source_lines, order_filter.narrow(applied_changes), LINE_KEY),
        star.rule,
    )
    orders = order_fact_from_measures(
        order_filter.narrow(star["stg_tpch_orders"]), line_measures(lines)
    )
    return Upsert(fact_table, order_filter.keys).commit(orders, gather=False)


def incremental_fct_orders(
    spark: SparkSession,
    location: str,
    namespace: Namespace | None = None,
    second_batch_from: datetime = midnight_utc(2025, 1, 15),
) -> DataFrame:
    """Apply the line change log to the order fact table in two batches, split by arrival time."""
    star = StarSchema(spark, location)
    namespace = namespace or Namespace.scratch(spark)
    Build(star, namespace).ensure_table(ORDER_FACT)
    changes = star.sources.staged(LINE_FEED)
    in_first_batch = F.col("received_at") < second_batch_from
    apply_line_batch(star, namespace, changes.where(in_first_batch))
    return apply_line_batch(star, namespace, changes.where(~in_first_batch))
