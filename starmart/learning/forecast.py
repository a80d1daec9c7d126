"""Quarterly revenue forecasts per nation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.functions.amounts import (
    DECIMAL_38_4,
    coalesce_zero,
    safe_divide,
    sum_or_zero,
)
from starmart.functions.dates import quarter_number
from starmart.functions.frames import drop_null_rows
from starmart.learning import DEFAULT_CUTOFF
from starmart.learning.trend import linear_trend
from starmart.models.star_schema import StarSchema
from starmart.operators.calendar import fill_calendar
from starmart.storage.namespace import Namespace

# Exponential decay of the weights per quarter, used to fit the trend and each nation's share of it.
_DECAY = 0.9


def forecast_revenue(
    report: DataFrame, cutoff: date = DEFAULT_CUTOFF, horizon: int = 4
) -> DataFrame:
    """Forecast ``horizon`` quarters, starting with the ``cutoff`` quarter, from earlier quarters.

    A small nation's series is too noisy to estimate trend or seasonality. Overall revenue is
    therefore modeled as a linear trend times a quarterly seasonal factor, and each nation as its
    recent share of that total. The model input has one row per nation and quarter.
    """
    first_quarter = F.trunc(F.lit(cutoff), "quarter")
    last_quarter = F.add_months(first_quarter, 3 * (horizon - 1))
    quarter = F.col("order_quarter")
    is_past = quarter < first_quarter
    valid_df = drop_null_rows(report, "nation_name", "order_quarter").where(
        quarter <= last_quarter
    )
    actuals = valid_df.groupBy("nation_name", quarter).agg(
        sum_or_zero("net_revenue").alias("sales")
    )
    nation_window = Window.partitionBy("nation_name")
    global_window = Window.partitionBy()
    with_history = actuals.withColumn(
        "has_past", F.max(is_past).over(nation_window)
    ).where("has_past")
    series = fill_calendar(
        with_history.drop("has_past"),
        ["nation_name"],
        "order_quarter",
        "3 MONTHS",
        last=last_quarter,
    )

    # Mask revenue in the forecast quarters to prevent data leakage.
    recency_weight = F.pow(F.lit(_DECAY), F.months_between(first_quarter, quarter) / 3)
    training_cols = {"seen": coalesce_zero("sales", "double"), "weight": recency_weight}
    series = series.withColumns(
        {name: F.when(is_past, value) for name, value in training_cols.items()}
    )
    time = quarter_number("order_quarter")
    season_window = Window.partitionBy(F.quarter(quarter))
    weight = F.col("weight")

    def fit_trend(values: Column) -> Column:
        return linear_trend(values, time, global_window, weight)

    def fit_scale_factor(fitted: Column, window: WindowSpec) -> Column:
        return safe_divide(
            F.sum(weight * F.col("seen")).over(window),
            F.sum(weight * fitted).over(window),
        )

    series = series.withColumn("trend", fit_trend(F.col("seen")))
    series = series.withColumn(
        "season",
        F.coalesce(fit_scale_factor(F.col("trend"), season_window), F.lit(1.0)),
    )
    series = series.withColumn("trend", fit_trend(safe_divide("seen", "season")))

    baseline = F.col("trend") * F.col("season")
    forecast = F.greatest(
        baseline * fit_scale_factor(baseline, nation_window), F.lit(0.0)
    )
    forecasts = series.withColumn("forecast_revenue", forecast)
    return forecasts.where(~is_past).select(
        "nation_name",
        "order_quarter",
        coalesce_zero("sales", DECIMAL_38_4).alias("actual_revenue"),
        F.round("forecast_revenue", 2).alias("forecast_revenue"),
    )


def forecast_nation_revenue(
    spark: SparkSession,
    location: str,
    marts: Namespace | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast each nation's quarterly revenue a year ahead and return it with the actuals."""
    star = StarSchema(spark, location, marts=marts)
    return forecast_revenue(star["mart_sales_by_nation_quarter"], cutoff)
