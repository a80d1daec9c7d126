"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.frames import drop_null_rows
from starmart.operators.ordered import OrderedGroups


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    weight_col: str | None = None,
) -> DataFrame:
    """Return each group's ``value_count`` and the nearest-rank value of each named percentile.

    Percentile p of n non-null values is the ceil(n*p/100)-th smallest, without interpolation.
    ``weight_col`` holds optional frequency weights. Spark's ``percentile`` keeps all of a group's
    values in one task's memory; this counts each distinct value first, then computes cumulative
    counts block by block.
    """
    frequency = F.sum(weight_col) if weight_col else F.count("*")
    counts_df = (
        drop_null_rows(df, value_col)
        .groupBy(*keys, value_col)
        .agg(frequency.alias("n"))
    )
    cumulative_df = (
        OrderedGroups.of(counts_df, keys, [value_col]).with_running_totals("n").rows
    )
    scaled_rank = (F.col("n_before") + F.col("n")) * 100
    return cumulative_df.groupBy(*keys).agg(
        F.sum("n").alias("value_count"),
        *(
            F.min(
                F.when(scaled_rank >= F.col("n_total") * percentile, F.col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
