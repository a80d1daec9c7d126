"""Cost and stock definitions for offers, which may contain duplicates, zeros and negatives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.frames import drop_null_rows
from starmart.storage.table import Partitioning

OFFER_KEY = ("part_key", "supplier_key")

# A batch of price lists covers few suppliers, so it rewrites only a few of these partitions.
BY_SUPPLIER_RANGE = Partitioning(
    "suppliers", "supplier_key", "pmod(supplier_key div 10000, 256)"
)


def get_min_unit_costs(offers: DataFrame) -> DataFrame:
    """Return the minimum positive supply cost per part and supplier as ``unit_cost``."""
    priced_offers = drop_null_rows(offers, *OFFER_KEY).where("supply_cost > 0")
    return priced_offers.groupBy(*OFFER_KEY).agg(
        F.min("supply_cost").alias("unit_cost")
    )


def aggregate_stock(offers: DataFrame) -> DataFrame:
    """Sum the positive available quantities per part and supplier as ``stock``."""
    in_stock_offers = drop_null_rows(offers, *OFFER_KEY).where("available_quantity > 0")
    return in_stock_offers.groupBy(*OFFER_KEY).agg(
        F.sum("available_quantity").alias("stock")
    )


def filter_deliverable_offers(offers: DataFrame) -> DataFrame:
    """Keep offers whose available quantity and supply cost are both positive."""
    return offers.where("available_quantity > 0 AND supply_cost > 0")
