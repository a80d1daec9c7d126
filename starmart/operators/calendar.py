"""Gap filling for time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_calendar(
    series_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    step: str,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Fill missing periods in each series from ``first`` to ``last``, which must span all rows.

    ``series_df`` is an aggregate with at most one row per key and period. ``date_col`` holds the
    period's start date and ``step`` is its length, such as ``3 MONTHS``. Added rows have null
    measures. Each row is exploded over the gap that follows it, so this takes one scan and no join.

    An omitted bound defaults to the earliest or latest period across all series. Computing it moves
    all rows to a single partition, which is only suitable for reports of a few hundred rows.
    """
    interval = F.expr(f"INTERVAL {step}")
    series_window = Window.partitionBy(*keys).orderBy(date_col)
    global_window = Window.partitionBy()
    first = F.min(date_col).over(global_window) if first is None else first
    last = F.max(date_col).over(global_window) if last is None else last
    start = F.when(F.lag(date_col).over(series_window).isNull(), first).otherwise(
        F.col(date_col)
    )
    end = F.coalesce(F.lead(date_col).over(series_window) - interval, last)
    spans_df = series_df.withColumn("_span", F.sequence(start, end, interval))
    is_original_row = F.col("_period") == F.col(date_col)
    measures = (name for name in series_df.columns if name not in (*keys, date_col))
    return spans_df.withColumn("_period", F.explode("_span")).select(
        *keys,
        F.col("_period").alias(date_col),
        *(F.when(is_original_row, F.col(name)).alias(name) for name in measures),
    )
