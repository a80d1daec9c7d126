"""Entity resolution: group customer accounts that belong to the same firm."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import order_quarter
from starmart.functions.frames import drop_null_rows
from starmart.models.star_schema import StarSchema
from starmart.models.summaries import SALES_GRAIN
from starmart.operators.components import with_components
from starmart.operators.joins import join_dimension, skew_safe_join
from starmart.storage.namespace import Namespace


def group_accounts_by_firm(customers: DataFrame) -> DataFrame:
    """Find connected components of accounts that match on phone, or on both name and address.

    Accounts that share a match key are linked to the one with the lowest customer key rather than
    pairwise, so a phone number shared by a million accounts produces only a million edges.
    """
    accounts = drop_null_rows(customers, "customer_key")
    digits = F.regexp_replace("customer_phone", "[^0-9]", "")
    phone = F.when(digits.rlike("[1-9]"), digits)
    # Normalized names, addresses and phones have no spaces, so a space delimiter avoids collisions.
    name_address = F.concat(
        _normalize_text("customer_name"),
        F.lit(" "),
        _normalize_text("customer_address"),
    )
    match_keys = drop_null_rows(
        accounts.select(
            "customer_key", F.explode(F.array(phone, name_address)).alias("trait")
        ),
        "trait",
    )
    match_groups = match_keys.groupBy("trait").agg(
        F.min("customer_key").alias("first_key"),
        F.max("customer_key").alias("last_key"),
    )
    edges = skew_safe_join(
        match_keys, match_groups.where("first_key < last_key"), "trait", "inner"
    )
    vertices = accounts.select("customer_key").distinct()
    return with_components(
        vertices, "customer_key", edges.select("customer_key", "first_key")
    )


def _normalize_text(column: str) -> Column:
    return F.nullif(F.replace(F.lower(column), F.lit(" ")), F.lit(""))


def duplicate_customer_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group accounts by firm so that duplicates do not inflate distinct customer counts."""
    return group_accounts_by_firm(StarSchema(spark, location)["stg_tpch_customers"])


def count_accounts_and_firms(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the distinct accounts and firms that placed orders, per nation and quarter.

    An account missing from the customer dimension counts as its own firm.
    """
    firm_accounts = skew_safe_join(
        customers, group_accounts_by_firm(customers), "customer_key"
    )
    active_accounts = orders.select("customer_key", order_quarter()).distinct()
    joined = join_dimension(
        active_accounts,
        firm_accounts,
        "customer_key",
        "nation_name",
        "region_name",
        "group_key",
    )
    return joined.groupBy(*SALES_GRAIN).agg(
        F.count_distinct("customer_key").alias("customer_count"),
        F.count_distinct(F.coalesce("group_key", "customer_key")).alias("firm_count"),
    )


def firms_by_nation_quarter(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Show how much duplicate accounts inflate the customer counts in the quarterly report."""
    star = StarSchema(spark, location, marts=marts)
    return count_accounts_and_firms(star["stg_tpch_orders"], star["dim_customers"])
