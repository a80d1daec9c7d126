"""Line fact table maintenance: change log merges, quarterly backfills and compaction."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.amounts import DECIMAL_38_6, total
from starmart.functions.dates import midnight_utc, order_quarter, quarters_between
from starmart.functions.frames import create_literal_df
from starmart.models.extracts import resolve_run_time, filter_since_extract
from starmart.models.facts import BY_ORDER_QUARTER, LINE_KEY
from starmart.models.intermediate import with_line_revenue, join_lines_with_orders
from starmart.models.revenue import PROPOSED_MAX_DISCOUNT, STANDARD_RULE, RevenueRule
from starmart.models.star_schema import StarSchema
from starmart.operators.changes import is_delete, get_latest_changes
from starmart.operators.joins import KeyFilter, KeySpan, skew_safe_join
from starmart.operators.merge import Upsert
from starmart.plans.build import Build
from starmart.sources.schemas import LINE_FEED
from starmart.storage.namespace import Namespace
from starmart.storage.scratch import materialize
from starmart.storage.table import NULL_PARTITION, TARGET_FILE_BYTES, Table

LINE_FACT = "fct_order_line_items"

# Default run time for merges and backfills in a trial run: one month after the extract.
UPDATE_TIME = midnight_utc(2025, 2, 1)

# Table property indicating that the fact table contains merged changes absent from its sources.
_HAS_MERGES = "has_merges"


def merge_into_line_fact(
    table: Table,
    changes: DataFrame,
    orders: DataFrame,
    run_time: datetime,
    rule: RevenueRule = STANDARD_RULE,
) -> DataFrame:
    """Atomically merge each line's latest change into the fact table and return the result.

    Updated lines keep their ``created_dttm`` and get ``run_time`` as ``updated_dttm``. Only quarter
    partitions with changed lines are rewritten. The table does not store source change timestamps,
    so pass the full log since the extract if changes can arrive out of order. Changes that predate
    the table's extract are ignored.
    """
    latest_changes = materialize(
        get_latest_changes(filter_since_extract(table, changes), LINE_KEY)
    )
    upsert = Upsert(table, latest_changes.select(*LINE_KEY))
    created_times = (
        upsert.stored_rows()
        .groupBy(*LINE_KEY)
        .agg(F.min("created_dttm").alias("since"))
    )
    order_headers = KeyFilter(latest_changes, "order_key").narrow(orders)
    new_rows = join_lines_with_orders(
        with_line_revenue(latest_changes.where(~is_delete()), rule),
        order_headers,
        run_time,
    )
    joined = skew_safe_join(new_rows, created_times, LINE_KEY)
    return upsert.commit(
        joined.withColumn("created_dttm", F.coalesce("since", "created_dttm")).drop(
            "since"
        ),
        {_HAS_MERGES: True},
        gather=False,
    )


def merge_line_changes(
    spark: SparkSession,
    location: str,
    namespace: Namespace | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Merge the line change log into the line fact table and return the merged table."""
    star = StarSchema(spark, location)
    table = Build(star, namespace).ensure_table(LINE_FACT)
    changes = star.sources.staged(LINE_FEED)
    run_time = resolve_run_time(namespace, run_time, UPDATE_TIME)
    return merge_into_line_fact(table, changes, star["stg_tpch_orders"], run_time)


def replace_quarters(table: Table, df: DataFrame, start: date, end: date) -> DataFrame:
    """Overwrite the quarter partitions from ``start`` through ``end`` with their rows in ``df``.

    The overwrite is atomic, so an interrupted backfill changes nothing and is safe to retry.
    The date filter is pushed down to the orders scan; other quarters are neither read nor written.
    """
    base_version = table.version()
    if base_version.partitioning != BY_ORDER_QUARTER:
        raise ValueError(f"{table.catalog_name} is not partitioned by order quarter")
    return table.amend(
        base_version,
        _filter_by_quarters(df, start, end),
        replacing=_quarter_partitions(start, end),
    )


def filter_sources_by_quarters(star: StarSchema, start: date, end: date) -> StarSchema:
    """Filter the sources to orders in the quarter range and the lines that may belong to them."""
    orders = _filter_by_quarters(star["stg_tpch_orders"], start, end)
    lines = KeySpan(orders, "order_key").candidates(star["stg_tpch_lineitems"])
    return star.with_stored({"stg_tpch_orders": orders, "stg_tpch_lineitems": lines})


def backfill_line_fact(
    spark: SparkSession,
    location: str,
    namespace: Namespace | None = None,
    first_quarter: date = date(2023, 1, 1),
    last_quarter: date = date(2023, 10, 1),
    max_discount: Decimal = PROPOSED_MAX_DISCOUNT,
    run_time: datetime | None = None,
) -> DataFrame:
    """Backfill a range of line fact quarters with a discount cap and return all quarterly totals.

    Rows are normally rebuilt from the sources. If changes have been merged, the stored rows are
    newer than the sources, so their revenue is recomputed instead.
    """
    table = Build(StarSchema(spark, location), namespace).ensure_table(LINE_FACT)
    run_time = resolve_run_time(namespace, run_time, UPDATE_TIME)
    rule = RevenueRule(max_discount)
    if table.properties().get(_HAS_MERGES):
        revenue_cols = {
            "net_revenue": rule.net(),
            "gross_revenue": F.expr(rule.gross_sql),
        }
        lines = table.read(_quarter_partitions(first_quarter, last_quarter))
        lines = lines.withColumns({**revenue_cols, "updated_dttm": F.lit(run_time)})
    else:
        star = StarSchema(spark, location, run_time, rule)
        lines = filter_sources_by_quarters(star, first_quarter, last_quarter).whole(
            LINE_FACT
        )
    updated_fact = replace_quarters(table, lines, first_quarter, last_quarter)
    return updated_fact.groupBy(order_quarter()).agg(
        F.count("*").alias("row_count"),
        total("net_revenue").alias("net_revenue"),
        total("gross_revenue", DECIMAL_38_6).alias("gross_revenue"),
        F.max("updated_dttm").alias("updated_dttm"),
    )


def compact_quarters(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a fact table and return quarterly totals with file counts before and after."""
    sizes_before = table.file_sizes()
    table.compact(target_file_bytes)
    file_count_rows = [
        (
            None if key == NULL_PARTITION else date.fromisoformat(key),
            len(sizes_before[key]),
            len(sizes_after),
        )
        for key, sizes_after in table.file_sizes().items()
    ]
    by_quarter = table.read().groupBy(order_quarter())
    totals = by_quarter.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_key").alias("order_count"),
        total("net_revenue").alias("net_revenue"),
        total("gross_revenue", DECIMAL_38_6).alias("gross_revenue"),
    )
    schema = "order_quarter date, files_before bigint, files_after bigint"
    file_counts = create_literal_df(table.spark, file_count_rows, schema)
    return skew_safe_join(totals, file_counts, "order_quarter", match_nulls=True)


def _filter_by_quarters(df: DataFrame, start: date, end: date) -> DataFrame:
    quarters = quarters_between(start, end)
    if not quarters:
        raise ValueError(f"The range from {start} to {end} holds no quarter")
    order_date = F.col("order_date")
    return df.where(
        (order_date >= quarters[0])
        & (order_date < F.add_months(F.lit(quarters[-1]), 3))
    )


def _quarter_partitions(start: date, end: date) -> set[str]:
    return {quarter.isoformat() for quarter in quarters_between(start, end)}
