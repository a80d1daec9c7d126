"""Consistency checks between two sources, or between two deliveries of the same source."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.frames import union_all, drop_null_rows
from starmart.models.extracts import EXTRACT_TIME
from starmart.models.star_schema import StarSchema
from starmart.operators.changes import is_delete, get_latest_changes
from starmart.operators.joins import skew_safe_join
from starmart.sources.reader import SourceReader
from starmart.sources.schemas import CUSTOMER, CUSTOMER_FEED, OFFER_FILES


def find_status_conflicts(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Return the orders whose header status differs from the status implied by their line items.

    The implied status is ``F`` if all lines are shipped, ``O`` if all are open and ``P`` if mixed.
    Lines with any other status are ignored.
    """
    status = F.col("line_status")
    lines_by_order = line_items.where(status.isin("F", "O")).groupBy("order_key")
    counts = lines_by_order.agg(
        F.count_if(status == "F").alias("shipped_lines"),
        F.count_if(status == "O").alias("open_lines"),
    )
    implied_status = F.expr(
        "CASE WHEN open_lines = 0 THEN 'F' WHEN shipped_lines = 0 THEN 'O' ELSE 'P' END"
    )
    headers = skew_safe_join(
        orders.select("order_key", "order_status"), counts, "order_key", "inner"
    )
    comparison = headers.withColumn("implied_status", implied_status)
    return comparison.where("order_status IS DISTINCT FROM implied_status")


def reconcile_order_status(spark: SparkSession, location: str) -> DataFrame:
    """Return the orders whose header status is inconsistent with their line item statuses."""
    star = StarSchema(spark, location)
    return find_status_conflicts(star["stg_tpch_orders"], star["stg_tpch_lineitems"])


def detect_extract_drift(
    accounts: DataFrame, changes: DataFrame, extracted_at: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compare the staged accounts with their state in the change log as of the extract time.

    ``finding`` is ``not_in_log``, ``closed_in_log``, ``not_in_extract`` or ``differs``. For
    ``differs``, ``differing_columns`` is a comma-separated list of the mismatched columns.
    """
    key, *attributes = CUSTOMER.staged_names
    latest = get_latest_changes(
        changes.where(F.col("changed_at") < extracted_at), [key]
    )
    log_state = latest.select(
        key, is_delete().alias("closed"), F.struct(*attributes).alias("logged")
    )
    mismatch_exprs = (
        F.when(~F.equal_null(name, f"logged.{name}"), name) for name in attributes
    )
    differing_columns = F.when(~F.col("closed"), F.concat_ws(",", *mismatch_exprs))
    finding = (
        F.when(F.col("closed").isNull(), "not_in_log")
        .when(F.col("closed"), "closed_in_log")
        .when(differing_columns != "", "differs")
    )
    comparison = skew_safe_join(drop_null_rows(accounts, key), log_state, key).select(
        key, finding.alias("finding"), differing_columns.alias("differing_columns")
    )
    only_in_log = skew_safe_join(
        log_state.where("NOT closed"), accounts.select(key).distinct(), key, "anti"
    )
    missing = only_in_log.select(key, F.lit("not_in_extract").alias("finding"))
    return union_all([drop_null_rows(comparison, "finding"), missing])


def reconcile_customer_extract(spark: SparkSession, location: str) -> DataFrame:
    """Return the accounts that differ between the extract and the change log."""
    reader = SourceReader(spark, location)
    return detect_extract_drift(reader.staged(CUSTOMER), reader.staged(CUSTOMER_FEED))


def find_duplicate_files(records: DataFrame) -> DataFrame:
    """Return the files that contain the same lines, in any order, as an earlier ``original_file``.

    Each delivery of a file name is treated as a separate file. Its fingerprint is a pair of sums of
    64-bit line hashes, so no file, however large, has to be shuffled to a single partition.
    """
    hashes = (
        F.xxhash64(F.lit(seed), "raw_line").cast("decimal(19,0)") for seed in (1, 2)
    )
    files = records.groupBy("file_name", "received_at").agg(
        F.count("*").alias("record_count"),
        F.array(*map(F.sum, hashes)).alias("fingerprint"),
    )
    earliest_file = F.min(F.struct("received_at", "file_name"))["file_name"]
    originals = files.groupBy("fingerprint").agg(earliest_file.alias("original_file"))
    comparison = skew_safe_join(files, originals, "fingerprint").drop("fingerprint")
    return comparison.where("file_name != original_file")


def resent_offer_files(spark: SparkSession, location: str) -> DataFrame:
    """Find price lists redelivered under a new name, whose stale quotes would be treated as new."""
    return find_duplicate_files(SourceReader(spark, location).read(OFFER_FILES))
