"""Full load cycle: rebuild from an extract, then incrementally update all eight tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import midnight_utc
from starmart.functions.frames import union_all
from starmart.functions.threads import parallel_map
from starmart.incremental.customers import upsert_dim_customers
from starmart.incremental.line_fact import merge_line_changes
from starmart.incremental.offers import upsert_offers
from starmart.incremental.order_fact import ORDER_FACT, apply_line_batch
from starmart.incremental.sales_report import SALES_REPORT
from starmart.models.extracts import EXTRACT_TIME, get_extract_time
from starmart.models.releases import read_current_tables
from starmart.models.star_schema import StarSchema
from starmart.plans.build import Build
from starmart.plans.full import control_totals, run_marts
from starmart.sources.schemas import LINE_FEED
from starmart.storage.namespace import Namespace


def catch_up(namespace: Namespace, location: str) -> DataFrame:
    """Apply the three feeds since the extract to a built namespace, and return control totals.

    The resulting rows match a full rebuild from the updated sources. Rerunning changes only audit
    timestamps, so an interrupted run is safe to retry.
    """
    spark = namespace.spark
    star = StarSchema(
        spark, location, extracted_at=get_extract_time(namespace.table(ORDER_FACT))
    )
    merges = [
        lambda: merge_line_changes(spark, location, namespace),
        lambda: apply_line_batch(star, namespace, star.sources.staged(LINE_FEED)),
        lambda: upsert_dim_customers(spark, location, namespace),
        lambda: upsert_offers(spark, location, namespace),
    ]
    parallel_map(spark, lambda merge: merge(), merges)
    # A customer's nation change affects their orders in every quarter, so rebuild the full report.
    Build(star.with_stored(read_current_tables(namespace)), namespace).publish(
        SALES_REPORT
    )
    return control_totals(read_current_tables(namespace))


def run_load_cycle(
    namespace: Namespace, location: str, extracted_at: datetime
) -> DataFrame:
    """Rebuild all models from an extract without checks, then ``catch_up`` on later changes."""
    run_marts(namespace.spark, location, namespace, extracted_at=extracted_at)
    return catch_up(namespace, location)


def reload_and_catch_up(
    spark: SparkSession,
    location: str,
    namespace: Namespace | None = None,
    extract_times: Sequence[datetime] = (EXTRACT_TIME, midnight_utc(2025, 1, 15)),
) -> DataFrame:
    """Run one load cycle per extract time and return the control totals for each cycle."""
    namespace = namespace or Namespace.scratch(spark)
    return union_all(
        run_load_cycle(namespace, location, extracted_at).select(
            F.lit(cycle).alias("cycle"), "*"
        )
        for cycle, extracted_at in enumerate(extract_times, start=1)
    )
