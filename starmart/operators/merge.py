"""Upserts and deletes on stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starmart.operators.joins import KeySpan, skew_safe_join
from starmart.storage.table import WHOLE_TABLE, Partitioning, Table


class Upsert:
    """Atomically replaces all existing rows that match the given keys.

    ``keys`` contains only the key columns, and matching is null-safe. It is evaluated several
    times, so it should be cheap to compute. Only partitions that contain a matching key are read
    and rewritten. A missing table is created with ``partitioning``. Set ``anew`` for a full
    refresh, which treats the existing data as stale and overwrites it as if the table were missing.
    """

    def __init__(
        self,
        table: Table,
        keys: DataFrame,
        partitioning: Partitioning | None = None,
        anew: bool = False,
    ):
        self._table = table
        self._keys = keys
        self._partitioning = partitioning
        self._base = table.version() if table.exists() and not anew else None
        self._touched = self._find_touched() if self._base else set()

    def stored_rows(self) -> DataFrame:
        """Return the existing rows that will be replaced. The table must exist."""
        return self._stored("semi")

    def with_stored(self, source_df: DataFrame) -> DataFrame:
        """Union ``source_df`` with the same columns of any existing rows that will be replaced."""
        return (
            source_df.unionByName(self.stored_rows().select(*source_df.columns))
            if self._base
            else source_df
        )

    def commit(
        self,
        source_df: DataFrame,
        properties: Mapping | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Upsert ``source_df`` and return the table. Keys with no replacement rows are deleted.

        If ``gather`` is false, retained rows are not shuffled back into their partitions.
        """
        if not self._base:
            return self._table.replace(source_df, self._partitioning, properties)
        merged_df = self._stored("anti").unionByName(source_df)
        return self._table.amend(
            self._base, merged_df, self._touched, properties, gather=gather
        )

    def _stored(self, how: str) -> DataFrame:
        candidates_df = self._table.read(self._touched, self._base)
        return skew_safe_join(
            candidates_df, self._keys, self._keys.columns, how, match_nulls=True
        )

    def _find_touched(self) -> set[str]:
        partitioning = self._base.partitioning
        if partitioning is None:
            return {WHOLE_TABLE}
        if partitioning.column in self._keys.columns:
            return partitioning.values_in(self._keys)
        existing_df = self._table.read(version=self._base)
        return partitioning.values_in(filter_by_keys(existing_df, self._keys))


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows matching ``keys``, pushing the first key column's range down to the scan."""
    candidates_df = KeySpan(keys, keys.columns[0]).candidates(df)
    return skew_safe_join(candidates_df, keys, keys.columns, "semi", match_nulls=True)
