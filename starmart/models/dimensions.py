"""The four dimension tables. Each keeps all staged rows and leaves text values unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nation_dimension(nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Left join nations to regions. If no region matches, ``region_key`` is also null."""
    renamed_nations = nations.withColumnRenamed("region_key", "claimed_region")
    joined = renamed_nations.join(
        regions, F.col("claimed_region") == F.col("region_key"), "left"
    )
    return joined.select("nation_key", "nation_name", "region_key", "region_name")


def customer_dimension(customers: DataFrame, nations: DataFrame) -> DataFrame:
    """Build the customer dimension, including nation and region names."""
    return _with_geography(customers.drop("customer_comment"), nations)


def supplier_dimension(suppliers: DataFrame, nations: DataFrame) -> DataFrame:
    """Build the supplier dimension, including nation and region names."""
    return _with_geography(suppliers.drop("supplier_comment"), nations)


def part_dimension(parts: DataFrame) -> DataFrame:
    """Build the part dimension."""
    return parts.drop("part_comment")


def _with_geography(accounts: DataFrame, nations: DataFrame) -> DataFrame:
    nation_lookup = nations.select("nation_key", "nation_name", "region_name")
    return accounts.join(nation_lookup, "nation_key", "left").drop("nation_key")
