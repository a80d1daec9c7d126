"""Generic checks. Each returns its violations, so a check passes when it returns no rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.frames import drop_null_rows
from starmart.operators.joins import COPIES, skew_safe_join, with_copies


def null_rows(rows: DataFrame, column: str) -> DataFrame:
    """Return the full rows where the column is null."""
    return rows.where(F.col(column).isNull())


def repeated_values(rows: DataFrame, column: str) -> DataFrame:
    """Return each duplicate non-null value, with its row count as ``n_records``."""
    return find_duplicate_keys(drop_null_rows(rows, column), [column])


def find_duplicate_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each key that appears in more than one row, treating null as a value."""
    return _value_counts(rows, *columns).where("n_records > 1")


def find_unaccepted_values(
    rows: DataFrame, column: str, accepted: Collection
) -> DataFrame:
    """Return each non-null value not in ``accepted``, with its row count as ``n_records``."""
    return _value_counts(rows.where(~F.col(column).isin(*accepted)), column)


def find_orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return each non-null foreign key with no matching parent, along with its row count.

    Aggregating first means the join shuffles one row per key instead of every child row.
    """
    return find_orphan_rows(_value_counts(child, foreign_key), foreign_key, parent, key)


def find_orphan_rows(
    child: DataFrame, foreign_key: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return the full child rows whose non-null foreign key has no matching parent."""
    parent_keys = parent.select(F.col(key).alias(foreign_key)).distinct()
    return skew_safe_join(
        drop_null_rows(child, foreign_key), parent_keys, foreign_key, "anti"
    )


def _value_counts(rows: DataFrame, *columns: str) -> DataFrame:
    return with_copies(rows).groupBy(*columns).agg(F.sum(COPIES).alias("n_records"))
