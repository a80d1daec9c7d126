"""Linear trend fitting for short time series."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_ROUNDING_TOLERANCE = 1e-4


def linear_trend(
    values: Column, time: Column, window: WindowSpec, weight: Column | float = 1.0
) -> Column:
    """Fit a least-squares line to a series' non-null values and evaluate it at every row.

    The slope is 0 if all values have the same time. Negative fitted values are clamped to 0.
    """
    masked_weight = F.when(values.isNotNull(), weight)
    time = time.cast("double")

    def mean(term: Column) -> Column:
        return F.try_divide(
            F.sum(masked_weight * term).over(window), F.sum(masked_weight).over(window)
        )

    variance = mean(time * time) - mean(time) * mean(time)
    covariance = mean(time * values) - mean(time) * mean(values)
    slope = F.when(variance > _ROUNDING_TOLERANCE, covariance / variance).otherwise(0.0)
    return F.greatest(mean(values) + slope * (time - mean(time)), F.lit(0.0))
