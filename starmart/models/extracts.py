"""Build run times and extract high-water marks."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import midnight_utc
from starmart.storage.namespace import Namespace
from starmart.storage.table import Table

# Fixed extract and build timestamp that keeps trial runs reproducible.
EXTRACT_TIME = midnight_utc(2025, 1, 1)

# Table property for the timestamp up to which the extract includes all changes, if known.
HIGH_WATER_MARK = "high_water_mark"


def resolve_run_time(
    namespace: Namespace | None,
    run_time: datetime | None,
    trial_run_time: datetime = EXTRACT_TIME,
) -> datetime:
    """Return ``run_time``, defaulting to now with a namespace and to ``trial_run_time`` without."""
    return run_time or (datetime.now(timezone.utc) if namespace else trial_run_time)


def get_extract_time(table: Table) -> datetime | None:
    """Return the high-water mark recorded by the table's build, if any."""
    high_water_mark = table.properties().get(HIGH_WATER_MARK)
    return datetime.fromisoformat(high_water_mark) if high_water_mark else None


def filter_since_extract(
    table: Table, feed: DataFrame, time_column: str = "changed_at"
) -> DataFrame:
    """Keep feed rows at or after the table's high-water mark, or all rows if it has none."""
    high_water_mark = get_extract_time(table)
    return (
        feed.where(F.col(time_column) >= high_water_mark) if high_water_mark else feed
    )
