"""Change data capture (CDC) helpers for logs with late, out-of-order and duplicate events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import skew_safe_join
from starmart.operators.ordered import get_latest_rows

# Changes are ordered by event time, never by arrival time.
CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    """Return whether a change is a delete. All other changes contain the full new row."""
    return F.col("op") == "D"


def delivery_lag_micros() -> Column:
    """Return the microseconds from event time to arrival time; clock skew can make it negative."""
    return F.unix_micros("received_at") - F.unix_micros("changed_at")


def is_delivered_later_than(max_lag: timedelta) -> Column:
    """Return whether a change's delivery lag exceeds ``max_lag``."""
    return delivery_lag_micros() > max_lag // timedelta(microseconds=1)


def get_latest_changes(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change for each key."""
    return get_latest_rows(changes_df, keys, CHANGE_ORDER)


def apply_changes(
    target_df: DataFrame, latest_changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply each key's latest change as an upsert or delete, replacing all rows with that key."""
    unchanged_df = skew_safe_join(
        target_df, latest_changes_df.select(*keys), keys, "anti"
    )
    return unchanged_df.unionByName(
        latest_changes_df.where(~is_delete()).select(*target_df.columns)
    )
