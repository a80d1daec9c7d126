"""Window functions for groups that may be too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.operators.joins import skew_safe_join
from starmart.storage.files import Folder
from starmart.storage.scratch import materialize

BLOCK_COLUMN = "_block"


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a limit on ``row_number`` within every task before the shuffle, so each map task
    shuffles at most ``limit`` rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values."""
    return top_n_per_group(
        df, keys, [F.desc(column) for column in order_by], 1, "_rank"
    ).drop("_rank")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within their groups and partitioned into blocks of roughly equal size.

    A plain window sorts each group in one task. Here the rows are range-partitioned by group and
    sort order, so a large group spans many blocks. Windows run within blocks, and one summary row
    per block and group propagates state between them. Only groups at a block boundary can span
    blocks, so at most two summary rows per block are joined back.

    The order expressions sort ascending with nulls first, and must uniquely identify a row within
    its group. Without keys, all rows form one group.
    """

    blocked: DataFrame
    keys: tuple[str, ...]
    order: tuple[Column | str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        scratch_dir: Folder | None = None,
    ) -> "OrderedGroups":
        """Range-partition rows into blocks, materialized to keep the sampled boundaries stable."""
        partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
        return cls(
            materialize(partitioned_df, scratch_dir), tuple(keys), tuple(order_by)
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.blocked.drop(BLOCK_COLUMN)

    def where(self, condition: Column | str) -> "OrderedGroups":
        """Filter the rows used by subsequent window operations."""
        return replace(self, blocked=self.blocked.where(condition))

    def with_running_totals(self, *measures: str) -> "OrderedGroups":
        """Add ``<measure>_before`` (sum of preceding rows) and ``<measure>_total`` (group sum)."""
        block_sums_df = self._per_block(
            *(F.sum(measure).alias(measure) for measure in measures)
        )
        preceding_window, full_window = _preceding_frame(
            self._across_blocks()
        ), _unbounded_frame(self._across_blocks())
        summary_df = block_sums_df.select(
            BLOCK_COLUMN,
            *self.keys,
            F.count("*").over(full_window).alias("_blocks"),
            *(
                F.sum(measure).over(preceding_window).alias(f"{measure}_before")
                for measure in measures
            ),
            *(
                F.sum(measure).over(full_window).alias(f"{measure}_total")
                for measure in measures
            ),
        )
        joined_df = self._join(summary_df.where("_blocks > 1").drop("_blocks"))
        preceding_window, full_window = _preceding_frame(
            self._within_block()
        ), _unbounded_frame(self._within_block())
        new_columns = {}
        for measure in measures:
            before_col = f"{measure}_before"
            total_col = f"{measure}_total"
            block_running_sum = F.coalesce(
                F.sum(measure).over(preceding_window), F.lit(0)
            )
            new_columns[before_col] = (
                F.coalesce(before_col, F.lit(0)) + block_running_sum
            )
            new_columns[total_col] = F.coalesce(
                total_col, F.sum(measure).over(full_window)
            )
        return replace(self, blocked=joined_df.withColumns(new_columns))

    def with_previous(self, column: str, output_col: str) -> "OrderedGroups":
        """Add the value of ``column`` from the previous row, or null for a group's first row."""
        return self._with_neighbor(column, output_col, F.lag, F.max_by)

    def with_next(self, column: str, output_col: str) -> "OrderedGroups":
        """Add the value of ``column`` from the next row, or null for a group's last row."""
        return self._with_neighbor(column, output_col, F.lead, F.min_by)

    def _with_neighbor(
        self, column: str, output_col: str, offset_fn, boundary_fn
    ) -> "OrderedGroups":
        # Wrap the value in a struct to distinguish a null value from a missing row.
        wrapped_value = F.struct(F.col(column).alias("value"))
        boundaries_df = self._per_block(
            boundary_fn(wrapped_value, F.struct(*self.order)).alias("_edge")
        )
        summary_df = boundaries_df.withColumn(
            "_edge", offset_fn("_edge").over(self._across_blocks())
        )
        neighbor = F.coalesce(
            offset_fn(wrapped_value).over(self._within_block()), "_edge"
        )
        joined_df = self._join(summary_df.where("_edge IS NOT NULL"))
        return replace(
            self,
            blocked=joined_df.withColumn(output_col, neighbor["value"]).drop("_edge"),
        )

    def _per_block(self, *aggregates: Column) -> DataFrame:
        return self.blocked.groupBy(BLOCK_COLUMN, *self.keys).agg(*aggregates)

    def _join(self, summary_df: DataFrame) -> DataFrame:
        # Safe to broadcast: at most two rows per block, regardless of data volume.
        return skew_safe_join(
            self.blocked,
            F.broadcast(summary_df),
            [BLOCK_COLUMN, *self.keys],
            match_nulls=True,
        )

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(BLOCK_COLUMN, *self.keys).orderBy(*self.order)

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
