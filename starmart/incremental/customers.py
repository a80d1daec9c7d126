"""Customer change log jobs: dimension upserts, SCD Type 2 history and point-in-time sales."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.amounts import total
from starmart.functions.dates import order_quarter, utc_date
from starmart.functions.frames import union_all, drop_null_rows
from starmart.models.dimensions import customer_dimension
from starmart.models.extracts import EXTRACT_TIME, HIGH_WATER_MARK
from starmart.models.star_schema import StarSchema
from starmart.models.summaries import order_and_customer_counts
from starmart.operators.changes import is_delete, get_latest_changes
from starmart.operators.joins import skew_safe_join
from starmart.operators.merge import Upsert
from starmart.operators.ordered import OrderedGroups
from starmart.plans.build import Build
from starmart.sources.reader import SourceReader
from starmart.sources.schemas import CUSTOMER, CUSTOMER_FEED
from starmart.storage.namespace import Namespace
from starmart.storage.scratch import materialize
from starmart.storage.table import Table

HISTORY_TABLE = "customer_history"


def merge_into_customers(
    table: Table,
    changes: DataFrame,
    nations: DataFrame,
    extracted_at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Merge each account's latest change since the high-water mark into the stored dimension.

    The extract contains all changes up to the high-water mark. Builds store it as a table
    property; if absent, it defaults to ``extracted_at``. Merging does not advance it, so
    late-arriving changes are still picked up by the next merge.

    Returns the table with ``row_action``: ``kept``, ``updated`` or ``inserted`` by this merge.
    """
    high_water_mark = (
        table.properties().get(HIGH_WATER_MARK) or extracted_at.isoformat()
    )
    recent_changes = changes.where(
        F.col("changed_at") >= datetime.fromisoformat(high_water_mark)
    )
    latest_changes = materialize(get_latest_changes(recent_changes, ["customer_key"]))
    changed_keys = latest_changes.select("customer_key")
    upsert = Upsert(table, changed_keys)
    existing_keys = (
        upsert.stored_rows().selectExpr("customer_key", "true AS was_stored").distinct()
    )
    row_actions = skew_safe_join(
        changed_keys, existing_keys, "customer_key"
    ).selectExpr("customer_key", "if(was_stored, 'updated', 'inserted') AS row_action")
    accounts = latest_changes.where(~is_delete()).select(*CUSTOMER.staged_names)
    merged = upsert.commit(
        customer_dimension(accounts, nations), {HIGH_WATER_MARK: high_water_mark}
    )
    return skew_safe_join(merged, row_actions, "customer_key").fillna(
        {"row_action": "kept"}
    )


def upsert_dim_customers(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Merge changes since the extract into the stored customer dimension."""
    star = StarSchema(spark, location)
    properties = {HIGH_WATER_MARK: EXTRACT_TIME.isoformat()}
    table = Build(star, namespace).ensure_table("dim_customers", properties)
    return merge_into_customers(
        table, star.sources.staged(CUSTOMER_FEED), star["dim_nations"]
    )


def build_customer_history(
    changes: DataFrame, tracked_cols: tuple[str, ...] = ("nation_key", "market_segment")
) -> DataFrame:
    """Build an SCD Type 2 history of the tracked columns from staged account changes.

    ``valid_to`` is exclusive, and null for the current version. A closed account has no version
    until it is reopened. Handles change logs that are heavily skewed toward one account.
    """
    # A closed account's state is a null struct, which differs from a struct of all-null fields.
    state = F.when(~is_delete(), F.struct(*tracked_cols))
    states = get_latest_changes(changes, ["customer_key", "changed_at"]).select(
        "customer_key", F.col("changed_at").alias("valid_from"), state.alias("state")
    )
    transitions = (
        OrderedGroups.of(states, ["customer_key"], ["valid_from"])
        .with_previous("state", "previous_state")
        .where("state IS DISTINCT FROM previous_state")
        .with_next("valid_from", "valid_to")
    )
    return drop_null_rows(transitions.rows, "state").selectExpr(
        "customer_key",
        "valid_from",
        "valid_to",
        "state.*",
        "valid_to IS NULL AS is_current",
    )


def snapshot_customers(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's nation and segment.

    The history is rebuilt from the full log, so late changes correct it and reruns are idempotent.
    """
    history = build_customer_history(
        SourceReader(spark, location).staged(CUSTOMER_FEED)
    )
    return (namespace or Namespace.scratch(spark)).table(HISTORY_TABLE).replace(history)


def with_nation_as_of(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the customer's ``nation_key`` as of the end of each order's UTC day.

    This as-of join deduplicates orders and changes to one row each per customer and day, then
    unions them. The number of days therefore bounds each window partition, even for skewed
    customers, and orders are never joined to their customer's entire change history.
    """
    dated_changes = changes.withColumn("order_date", utc_date("changed_at"))
    join_keys = ["customer_key", "order_date"]
    daily_states = get_latest_changes(dated_changes, join_keys).select(
        *join_keys,
        F.struct(F.when(~is_delete(), F.col("nation_key")).alias("nation_key")).alias(
            "state"
        )
    )
    order_days = drop_null_rows(orders, *join_keys).select(*join_keys).distinct()
    as_of_window = Window.partitionBy("customer_key").orderBy(
        "order_date", F.isnull("state")
    )
    timeline = union_all([daily_states, order_days]).withColumn(
        "known", F.last("state", ignorenulls=True).over(as_of_window)
    )
    return skew_safe_join(
        orders,
        timeline.where("state IS NULL").select(*join_keys, "known.nation_key"),
        join_keys,
    )


def sales_by_nation_as_of(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Report quarterly sales by the customer's nation as of the order date."""
    star = StarSchema(spark, location, marts=marts)
    orders = with_nation_as_of(star["fct_orders"], star.sources.staged(CUSTOMER_FEED))
    enriched_orders = orders.join(star["stg_tpch_nations"], "nation_key", "left")
    return enriched_orders.groupBy("nation_name", order_quarter()).agg(
        *order_and_customer_counts(), total("net_revenue").alias("net_revenue")
    )
