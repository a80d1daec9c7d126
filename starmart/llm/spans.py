"""Column expressions for spans: structs with a zero-based ``start`` and an exclusive ``end``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Otherwise, Spark re-evaluates an expression referenced in a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def merge_spans(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and merge the ``start`` to ``end`` ranges into a sorted ``spans`` array."""
    merged = union_ranges(F.collect_list("start"), F.collect_list("end"))
    return df.groupBy(*keys).agg(merged.alias("spans"))


def union_ranges(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent ranges into spans. Starts and ends may be in any order.

    Once both arrays are sorted, a gap occurs exactly where a start exceeds the previous end.
    """

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        span_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        span_ends = F.filter(
            ends, lambda end, i: F.ifnull(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(span_starts, span_ends, span_of)

    return let(
        F.struct(
            F.sort_array(starts).alias("starts"), F.sort_array(ends).alias("ends")
        ),
        merge_sorted,
    )


def span_of(start: Column, end: Column) -> Column:
    """Build a span struct from its start and end offsets."""
    return F.struct(start.alias("start"), end.alias("end"))


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )
