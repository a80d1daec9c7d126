"""The star schema denormalized into one wide table, for reporting tools without join support."""

from pyspark.sql import DataFrame, SparkSession

from starmart.models.star_schema import StarSchema
from starmart.models.widths import DEFAULT_BIT_WIDTHS
from starmart.operators.joins import join_parent
from starmart.operators.packed import PackedRows
from starmart.storage.namespace import Namespace

_DIMENSION_KEYS = ("customer_key", "part_key", "supplier_key")
_LINE_COLUMNS = (
    *("order_key", "line_number", "order_date"),
    *_DIMENSION_KEYS,
    *("quantity", "net_revenue", "gross_revenue"),
)


def flatten_star(
    lines: DataFrame, customers: DataFrame, parts: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Join the line item fact table to the customer, part and supplier dimensions.

    Line items are shuffled once per dimension, in bit-packed form. Parts are joined last because
    they increase the row size the most.
    """
    packed = PackedRows(
        lines.select(*_LINE_COLUMNS), DEFAULT_BIT_WIDTHS, _DIMENSION_KEYS
    )
    joined = packed.rows
    for prefix, dimension in {"customer": customers, "supplier": suppliers}.items():
        renames = {"nation_name": f"{prefix}_nation", "region_name": f"{prefix}_region"}
        dimension_attrs = dimension.withColumnsRenamed(renames).drop("account_balance")
        joined = join_parent(joined, dimension_attrs, f"{prefix}_key", shuffled=True)
    return packed.unpack(
        join_parent(joined, parts, "part_key", shuffled=True)
    ).selectExpr(
        *_LINE_COLUMNS,
        "customer_name",
        "market_segment",
        "customer_nation",
        "customer_region",
        "part_name",
        "brand",
        "part_type",
        "supplier_name",
        "supplier_nation",
        "supplier_region",
    )


def wide_order_lines(
    spark: SparkSession,
    location: str,
    marts: Namespace | None = None,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Write line items with their customer, part and supplier attributes to one wide table."""
    star = StarSchema(spark, location, marts=marts)
    model_names = (
        "fct_order_line_items",
        "dim_customers",
        "dim_parts",
        "dim_suppliers",
    )
    wide_lines = flatten_star(*map(star.whole, model_names))
    return (
        (namespace or Namespace.scratch(spark))
        .table("wide_order_lines")
        .replace(wide_lines)
    )
