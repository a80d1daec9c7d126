"""Two views of the order line CDC stream: each line's current state, and hourly change counts.

Both merges are idempotent, so duplicate events and replayed batches need no special handling.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.amounts import sum_or_zero
from starmart.functions.dates import utc_date_sql, utc_hour
from starmart.models.facts import BY_ORDER_RANGE, LINE_KEY
from starmart.models.revenue import STANDARD_RULE
from starmart.operators.changes import CHANGE_ORDER, is_delete, is_delivered_later_than
from starmart.operators.joins import skew_safe_join
from starmart.operators.merge import Upsert
from starmart.sources.reader import SourceReader
from starmart.sources.schemas import LINE_FEED
from starmart.storage.namespace import Namespace
from starmart.storage.table import Partitioning, Table
from starmart.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    read_inbox,
    start_stream,
)
from starmart.streaming.replay import split_by_arrival_time, replay

LINE_STATES_TABLE = "line_states"
COUNTED_CHANGES_TABLE = "counted_line_changes"
OVERDUE_CHANGES_TABLE = "overdue_line_changes"
HOURLY_CHANGES_TABLE = "line_changes_per_hour"

OVERDUE_AFTER = timedelta(hours=24)

# Duplicates share an event time, so a batch only needs to read its own weekly partitions.
_WEEKLY_PARTITIONING = Partitioning(
    "week", "changed_at", f"trunc({utc_date_sql('changed_at')}, 'week')"
)


def merge_line_states(namespace: Namespace, batch: MicroBatch) -> None:
    """Upsert the latest change and the earliest change time seen so far for each line in a batch."""
    value_columns = {
        name: F.col(name) for name in ("quantity", "return_flag", "line_status")
    }
    value_columns["net_revenue"] = STANDARD_RULE.net()
    states = batch.rows.select(
        *LINE_KEY,
        "change_id",
        "changed_at",
        F.col("changed_at").alias("first_changed_at"),
        is_delete().alias("is_deleted"),
        *(
            F.when(~is_delete(), column).alias(name)
            for name, column in value_columns.items()
        ),
    )
    upsert = Upsert(
        namespace.table(LINE_STATES_TABLE),
        states.select(*LINE_KEY).distinct(),
        BY_ORDER_RANGE,
    )
    grouped = upsert.with_stored(states).groupBy(*LINE_KEY)
    merged = grouped.agg(
        F.max(F.struct(*CHANGE_ORDER, "is_deleted", *value_columns)).alias("newest"),
        F.min("first_changed_at").alias("first_changed_at"),
    )
    upsert.commit(merged.select("*", "newest.*").select(*states.columns))


def start_line_states(
    namespace: Namespace, inbox: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that tracks each line's current state from the changes in ``inbox``."""
    changes = read_inbox(namespace.spark, inbox, LINE_FEED, pace)
    process_batch = partial(merge_line_states, namespace)
    return start_stream(changes, namespace, "line_states", process_batch, pace)


def stream_line_changes(
    spark: SparkSession, location: str, num_batches: int = 2
) -> DataFrame:
    """Stream the change log and return each changed line's current state, including deleted lines."""
    namespace = Namespace.scratch(spark)
    change_batches = split_by_arrival_time(
        SourceReader(spark, location).read(LINE_FEED), num_batches
    )
    replay(partial(start_line_states, namespace), change_batches)
    return namespace.table(LINE_STATES_TABLE).read()


def count_changes(namespace: Namespace, batch: MicroBatch) -> None:
    """Route new changes to the counted or overdue table and recompute the affected hourly windows.

    Lateness is based on each change's event time and arrival time rather than a watermark, so the
    counts do not depend on micro-batch boundaries.
    """
    week_partitions = _WEEKLY_PARTITIONING.values_in(batch.rows)
    is_overdue = is_delivered_later_than(OVERDUE_AFTER)
    _append_new_changes(
        namespace.table(OVERDUE_CHANGES_TABLE),
        batch.rows.where(is_overdue),
        week_partitions,
    )
    on_time_changes = batch.rows.where(~is_overdue).select(
        "change_id",
        "changed_at",
        "op",
        F.when(~is_delete(), STANDARD_RULE.net()).alias("revenue"),
    )
    counted_table = namespace.table(COUNTED_CHANGES_TABLE)
    _append_new_changes(counted_table, on_time_changes, week_partitions)

    window_start = utc_hour("changed_at").alias("window_start")
    windows = on_time_changes.select(window_start).distinct()
    window_changes = skew_safe_join(
        counted_table.read(week_partitions).select("*", window_start),
        windows,
        "window_start",
        "semi",
    )
    hourly_totals = window_changes.groupBy("window_start").agg(
        F.count("*").alias("change_count"),
        F.count_if(F.col("op") == "I").alias("insert_count"),
        F.count_if(F.col("op") == "U").alias("update_count"),
        F.count_if(is_delete()).alias("delete_count"),
        sum_or_zero("revenue").alias("net_revenue"),
    )
    Upsert(namespace.table(HOURLY_CHANGES_TABLE), windows).commit(hourly_totals)


def _append_new_changes(
    table: Table, changes: DataFrame, week_partitions: set[str]
) -> None:
    new_changes = changes.distinct()
    if table.exists():
        new_changes = skew_safe_join(
            new_changes,
            table.read(week_partitions).select("change_id"),
            "change_id",
            "anti",
        )
    table.append(new_changes, _WEEKLY_PARTITIONING)


def start_change_windows(
    namespace: Namespace, inbox: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that counts line changes from ``inbox`` in hourly event-time windows."""
    changes = read_inbox(namespace.spark, inbox, LINE_FEED, pace)
    process_batch = partial(count_changes, namespace)
    return start_stream(changes, namespace, "change_windows", process_batch, pace)


def stream_change_windows(
    spark: SparkSession, location: str, num_batches: int = 2
) -> DataFrame:
    """Count deduplicated line changes per UTC hour, routing overdue changes to a separate table."""
    namespace = Namespace.scratch(spark)
    change_batches = split_by_arrival_time(
        SourceReader(spark, location).read(LINE_FEED), num_batches
    )
    replay(partial(start_change_windows, namespace), change_batches)
    return namespace.table(HOURLY_CHANGES_TABLE).read()
