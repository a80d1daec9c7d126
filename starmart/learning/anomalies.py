"""Detect daily sales anomalies, which suggest a faulty load or a business event."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.functions.amounts import (
    DECIMAL_38_4,
    coalesce_zero,
    safe_divide,
    total,
    sum_or_zero,
)
from starmart.functions.frames import union_all, drop_null_rows
from starmart.learning.trend import linear_trend
from starmart.models.star_schema import StarSchema
from starmart.operators.calendar import fill_calendar
from starmart.operators.joins import COPIES, join_dimension, weighted_measure
from starmart.reports.daily import LAST_DAY
from starmart.sources.schemas import LOADED_ORDERS
from starmart.storage.namespace import Namespace
from starmart.storage.scratch import materialize

_SERIES_KEYS = ("scope", "nation_name")
_MEASURES = {
    "order_count": "bigint",
    "net_revenue": DECIMAL_38_4,
    "squared_values": "double",
}

# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745

# A date range is an outlier if a gap of more than this many days isolates it and its order count
# is below this fraction of the largest range's.
_ISOLATION_DAYS = 366
_MAX_OUTLIER_FRACTION = 0.01


def score_sales_anomalies(
    orders: DataFrame,
    customers: DataFrame,
    threshold: float = 4.0,
    through: date | None = None,
) -> DataFrame:
    """Score daily order counts and revenue against expected values, per nation and overall.

    Expected orders are each series' growth curve times year, month and weekday factors shared by
    all nations. Expected revenue is expected orders times the series' average order value trend.
    The model is fitted twice; the second fit excludes the days flagged by the first.

    Returns a row for every day, including days without orders, up to the later of the last order
    and ``through``, the last day that should have been loaded. ``scope`` is ``nation`` or ``all``.
    Scores are in standard deviations. Beyond ``threshold``, ``finding`` is ``missing_orders`` or
    ``missing_revenue``, which suggest a failed load, or ``order_spike`` or ``revenue_spike``,
    which suggest a duplicate load, a price typo or a real event. Consecutive days without orders
    are also evaluated as a group. Dates of a small group of orders more than a year away from all
    others are flagged as ``stray_date``.
    """
    sales = materialize(_aggregate_daily_sales(orders, customers))
    start_date, last_order_date = _trading_period(sales)
    end_date = F.greatest(last_order_date, F.lit(through))
    in_period = F.col("order_date").between(start_date, end_date)
    gap_filled = fill_calendar(
        sales.where(in_period),
        _SERIES_KEYS,
        "order_date",
        "1 DAY",
        start_date,
        end_date,
    )
    daily = gap_filled.withColumns(
        {name: coalesce_zero(name, dtype) for name, dtype in _MEASURES.items()}
    )
    after_last_order = F.col("order_date") > last_order_date
    first_fit = materialize(
        _fit_and_score(daily.withColumn("is_anomaly", after_last_order), threshold)
    )
    second_fit = _fit_and_score(
        first_fit.select(*daily.columns, "is_anomaly"), threshold
    )
    date_outliers = sales.where(~in_period).selectExpr(
        "*", "true AS is_anomaly", "'stray_date' AS finding"
    )
    return union_all([second_fit, date_outliers]).select(
        *_SERIES_KEYS,
        "order_date",
        "order_count",
        "expected_orders",
        "order_score",
        "net_revenue",
        "expected_revenue",
        "revenue_score",
        "is_anomaly",
        "finding",
    )


def _aggregate_daily_sales(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate the order fact to one row per series and day, the only input to later steps."""
    joined = join_dimension(
        drop_null_rows(orders, "order_date"), customers, "customer_key", "nation_name"
    )
    by_nation = joined.groupBy("nation_name", "order_date").agg(
        F.sum(COPIES).alias("order_count"),
        total(weighted_measure("net_revenue")).alias("net_revenue"),
        F.sum(F.pow("net_revenue", 2) * F.col(COPIES)).alias("squared_values"),
    )
    return (
        by_nation.withColumn("scope", F.explode(F.array(F.lit("nation"), F.lit("all"))))
        .withColumn("nation_name", F.expr("if(scope = 'nation', nation_name, NULL)"))
        .groupBy(*_SERIES_KEYS, "order_date")
        .agg(
            *(sum_or_zero(name, dtype).alias(name) for name, dtype in _MEASURES.items())
        )
    )


def _trading_period(sales: DataFrame) -> tuple[Column, Column]:
    """Return the first and last trading dates, ignoring outliers such as a mistyped year."""
    # Safe to collect: at most one row per calendar day.
    order_counts = dict(
        sales.where("scope = 'all'").select("order_date", "order_count").collect()
    )
    periods: list[list[date]] = []
    for day in sorted(order_counts):
        if not periods or (day - periods[-1][-1]).days > _ISOLATION_DAYS:
            periods.append([])
        periods[-1].append(day)
    sizes = [sum(map(order_counts.get, days)) for days in periods]
    valid_periods = [
        days
        for days, size in zip(periods, sizes)
        if size >= _MAX_OUTLIER_FRACTION * max(sizes)
    ]
    start_date, end_date = (
        (valid_periods[0][0], valid_periods[-1][-1]) if valid_periods else (None, None)
    )
    return F.lit(start_date).cast("date"), F.lit(end_date).cast("date")


def _fit_and_score(daily: DataFrame, threshold: float) -> DataFrame:
    """Fit the model on days not flagged ``is_anomaly``, then recompute all scores and flags."""
    series_window = Window.partitionBy(*_SERIES_KEYS)
    time = F.unix_date("order_date")
    is_inlier = ~F.col("is_anomaly")
    orders = F.when(is_inlier, F.col("order_count").cast("double"))
    revenue = F.when(is_inlier, F.col("net_revenue").cast("double"))

    def calibrate(actual: Column, expected_col: str, window: WindowSpec) -> Column:
        fitted_sum = F.sum(F.when(is_inlier, F.col(expected_col))).over(window)
        return F.col(expected_col) * F.coalesce(
            safe_divide(F.sum(actual).over(window), fitted_sum), F.lit(1.0)
        )

    growth = F.exp(linear_trend(F.log1p(orders), time, series_window))
    daily = daily.withColumn("expected_orders", growth)
    daily = daily.withColumn(
        "expected_orders", calibrate(orders, "expected_orders", series_window)
    )
    for season in (
        F.year("order_date"),
        F.month("order_date"),
        F.dayofweek("order_date"),
    ):
        season_window = Window.partitionBy("scope", season)
        daily = daily.withColumn(
            "expected_orders", calibrate(orders, "expected_orders", season_window)
        )
    order_value = linear_trend(safe_divide(revenue, orders), time, series_window)
    daily = daily.withColumn("expected_revenue", F.col("expected_orders") * order_value)

    # Dividing revenue by this unit gives it roughly the variance of a Poisson count.
    sum_of_squares = F.sum(F.when(is_inlier, F.col("squared_values"))).over(
        series_window
    )
    daily = daily.withColumn(
        "unit", safe_divide(sum_of_squares, F.sum(F.abs(revenue)).over(series_window))
    )
    residuals = {
        "order_score": _anscombe_residual(
            F.col("order_count"), F.col("expected_orders")
        ),
        "revenue_score": _anscombe_residual(
            safe_divide("net_revenue", "unit"), safe_divide("expected_revenue", "unit")
        ),
    }
    # Correct for overdispersion: at high volumes, sales vary more than a Poisson model predicts.
    scores = {
        name: F.col(name)
        / F.greatest(
            F.median(F.abs(name)).over(series_window) / _NORMAL_MAD, F.lit(1.0)
        )
        for name in residuals
    }
    # Consecutive days without orders share a running total, which serves as their group key.
    daily = daily.withColumn(
        "so_far", F.sum("order_count").over(series_window.orderBy("order_date"))
    )
    is_empty = F.col("order_count") == 0
    missing_orders = F.sum(F.when(is_empty, F.col("expected_orders")))
    is_outage = is_empty & (
        missing_orders.over(Window.partitionBy(*_SERIES_KEYS, "so_far")) > threshold**2
    )
    finding = (
        F.when(is_outage | (F.col("order_score") < -threshold), "missing_orders")
        .when(F.col("order_score") > threshold, "order_spike")
        .when(F.col("revenue_score") < -threshold, "missing_revenue")
        .when(F.col("revenue_score") > threshold, "revenue_spike")
    )
    scored = daily.withColumns(residuals).withColumns(scores)
    return scored.withColumn("finding", finding).withColumn(
        "is_anomaly", F.isnotnull("finding")
    )


def _anscombe_residual(count: Column, expected: Column) -> Column:
    """Return the residual after the Anscombe transform, which stabilizes Poisson variance near 1."""
    sqrt_actual, sqrt_expected = (
        F.sqrt(F.greatest(value, F.lit(0)) + 3 / 8) for value in (count, expected)
    )
    return 2 * (sqrt_actual - sqrt_expected)


def detect_revenue_anomalies(
    spark: SparkSession,
    location: str,
    marts: Namespace | None = None,
    threshold: float = 4.0,
    through: date = LAST_DAY,
) -> DataFrame:
    """Fit a baseline for each nation's daily orders and revenue, and flag anomalous days."""
    star = StarSchema(spark, location, marts=marts)
    return score_sales_anomalies(
        star["fct_orders"], star["dim_customers"], threshold, through
    )


def detect_load_faults(
    spark: SparkSession, location: str, threshold: float = 4.0, through: date = LAST_DAY
) -> DataFrame:
    """Return days with missing, duplicate, misdated or corrupt order headers in nightly loads."""
    star = StarSchema(spark, location)
    loaded = star.with_stored({"stg_tpch_orders": star.sources.staged(LOADED_ORDERS)})
    scored = score_sales_anomalies(
        loaded["fct_orders"], loaded["dim_customers"], threshold, through
    )
    return scored.where("is_anomaly").drop("is_anomaly")
