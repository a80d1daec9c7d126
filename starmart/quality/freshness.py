"""Freshness monitoring for the change feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import MICROS_PER_SECOND, floor_div_sql, utc_date
from starmart.functions.frames import union_all
from starmart.operators.changes import delivery_lag_micros, is_delivered_later_than
from starmart.sources.reader import SourceReader
from starmart.sources.schemas import CUSTOMER_FEED, LINE_FEED


def summarize_daily_arrivals(
    feed: DataFrame, late_threshold: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Summarize a change feed by UTC arrival date.

    ``fresh_through`` is the latest change timestamp received by the end of that day.
    """
    changes = feed.groupBy("change_id", "changed_at", "received_at").count()
    daily_stats = changes.groupBy(utc_date("received_at").alias("received_date")).agg(
        F.count("*").alias("change_count"),
        F.sum(F.col("count") - 1).alias("redelivered_rows"),
        F.count_if(is_delivered_later_than(late_threshold)).alias("late_changes"),
        F.max(delivery_lag_micros()).alias("max_lag"),
        F.max("changed_at").alias("newest"),
    )
    # The unpartitioned window is safe because its input has only one row per day.
    return daily_stats.withColumns(
        {
            "max_lag_seconds": F.expr(floor_div_sql("max_lag", MICROS_PER_SECOND)),
            "fresh_through": F.max("newest").over(Window.orderBy("received_date")),
        }
    ).drop("max_lag", "newest")


def feed_freshness(spark: SparkSession, location: str) -> DataFrame:
    """Report daily volume, redeliveries, late arrivals and freshness for both change feeds."""
    reader = SourceReader(spark, location)
    return union_all(
        summarize_daily_arrivals(reader.read(feed)).select(
            F.lit(feed.name).alias("feed"), "*"
        )
        for feed in (LINE_FEED, CUSTOMER_FEED)
    )
