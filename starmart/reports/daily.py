"""Daily time series computed from date intervals: open lines and recently active customers.

To avoid a range join against the calendar, each interval emits a positive delta on its first day
and a matching negative delta after its last. Totals are a running sum over one row per day.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.amounts import DECIMAL_38_4, coalesce_zero
from starmart.functions.frames import create_literal_df, union_all, drop_null_rows
from starmart.models.star_schema import StarSchema
from starmart.operators.joins import (
    COPIES,
    join_dimension,
    weighted_measure,
    with_copies,
)
from starmart.storage.namespace import Namespace

# The default reporting period; both bounds are inclusive.
FIRST_DAY = date(2019, 1, 1)
LAST_DAY = date(2024, 12, 31)


def _delta_struct(day: Column | str, **deltas: Column) -> Column:
    day = F.col(day) if isinstance(day, str) else day
    return F.struct(
        day.alias("day"), *(delta.alias(name) for name, delta in deltas.items())
    )


def _accumulate_daily_deltas(
    deltas: DataFrame,
    keys: Sequence[str],
    measure_types: Mapping[str, str],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return each group's running totals for every day in the period from its first delta on."""
    in_period = deltas.where(F.col("day") <= last_day).withColumn(
        "day", F.greatest("day", F.lit(first_day))
    )
    daily_deltas = in_period.groupBy(*keys, "day").agg(
        *(F.sum(name).alias(name) for name in measure_types)
    )
    window = Window.partitionBy(*keys).orderBy("day")
    valid_through = F.coalesce(
        F.date_sub(F.lead("day").over(window), 1), F.lit(last_day)
    )
    running_totals = daily_deltas.select(
        *keys,
        F.sequence("day", valid_through).alias("day"),
        *(
            coalesce_zero(F.sum(name).over(window), dtype).alias(name)
            for name, dtype in measure_types.items()
        ),
    )
    return running_totals.withColumn("day", F.explode("day"))


def compute_daily_backlog(
    lines: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Compute the daily backlog of line fact rows that were ordered but not yet shipped."""
    day_after_period = F.lit(last_day + timedelta(days=1))
    with_close_date = with_copies(lines).withColumn(
        "closed", F.coalesce("ship_date", day_after_period)
    )
    intervals = with_close_date.where("order_date < closed")
    line_intervals = intervals.groupBy("order_date", "closed").agg(
        F.sum(COPIES).alias("lines"),
        F.sum(weighted_measure("net_revenue")).alias("revenue"),
    )
    # Every line of an order is joined to each of its headers, so its intervals merge into one.
    order_intervals = intervals.groupBy("order_key").agg(
        F.min("order_date").alias("order_date"),
        F.max("closed").alias("closed"),
        F.lit(1).alias("orders"),
    )

    def build_delta(day: str, sign: int) -> Column:
        return _delta_struct(
            day,
            **{f"open_{m}": F.col(m) * sign for m in ("lines", "orders", "revenue")},
        )

    deltas = union_all([line_intervals, order_intervals]).select(
        F.inline(F.array(build_delta("order_date", 1), build_delta("closed", -1)))
    )
    period_start = create_literal_df(lines.sparkSession, [(first_day,)], "day date")
    measure_types = {
        "open_lines": "bigint",
        "open_orders": "bigint",
        "open_revenue": DECIMAL_38_4,
    }
    backlog = _accumulate_daily_deltas(
        union_all([deltas, period_start]), [], measure_types, first_day, last_day
    )
    return backlog.withColumnRenamed("day", "backlog_date")


def open_order_backlog(
    spark: SparkSession,
    location: str,
    marts: Namespace | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Report the lines, orders and revenue awaiting shipment at the end of each day."""
    lines = StarSchema(spark, location, marts=marts).weighted_lines("order_date")
    return compute_daily_backlog(lines, first_day, last_day)


def compute_trailing_activity(
    orders: DataFrame,
    customers: DataFrame,
    window_days: int = 90,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute exact distinct customer counts and revenue per region over a trailing window.

    Each order date starts an active interval that ends when the date leaves the window or the
    customer orders again. A customer's intervals therefore never overlap and can be summed.
    """
    enriched = join_dimension(
        drop_null_rows(orders, "order_date"), customers, "customer_key", "region_name"
    )
    order_days = enriched.groupBy("region_name", "customer_key", "order_date").agg(
        F.sum(weighted_measure("net_revenue")).alias("revenue")
    )
    customer_window = Window.partitionBy("region_name", "customer_key").orderBy(
        "order_date"
    )
    expiry_date = F.date_add("order_date", window_days)
    intervals = order_days.withColumn(
        "relieved", F.least(expiry_date, F.lead("order_date").over(customer_window))
    )

    def build_delta(day: Column | str, customer_sign: int, order_sign: int) -> Column:
        return _delta_struct(
            day,
            active_customers=F.when(F.col("customer_key").isNotNull(), customer_sign),
            net_revenue=F.col("revenue") * order_sign,
            order_days=F.lit(order_sign),
        )

    delta_array = F.array(
        build_delta("order_date", 1, 1),
        build_delta("relieved", -1, 0),
        build_delta(expiry_date, 0, -1),
    )
    measure_types = {
        "active_customers": "bigint",
        "net_revenue": DECIMAL_38_4,
        "order_days": "bigint",
    }
    deltas = intervals.select("region_name", F.inline(delta_array))
    running_totals = _accumulate_daily_deltas(
        deltas, ["region_name"], measure_types, first_day, last_day
    )
    return (
        running_totals.where("order_days > 0")
        .drop("order_days")
        .withColumnRenamed("day", "window_end")
    )


def rolling_active_customers(
    spark: SparkSession,
    location: str,
    marts: Namespace | None = None,
    window_days: int = 90,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Report, per region and day, how many customers ordered in the last ``window_days`` days."""
    star = StarSchema(spark, location, marts=marts)
    orders = star["fct_orders"]
    customers = star["dim_customers"]
    return compute_trailing_activity(
        orders, customers, window_days, first_day, last_day
    )
