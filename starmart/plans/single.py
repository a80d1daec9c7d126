"""Jobs that build a single model from the sources and return the published view or table.

If no namespace is given, each job uses a new temporary one that lasts until the application ends.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.frames import union_all
from starmart.functions.threads import parallel_map
from starmart.models.definitions import MODELS, STAGING_VIEWS
from starmart.models.star_schema import StarSchema
from starmart.plans.build import Build
from starmart.quality.audit import audit, record_audit
from starmart.quality.declared import MODEL_CHECKS
from starmart.quality.profile import profile_value_ranges
from starmart.storage.namespace import Namespace

_log = logging.getLogger(__name__)


def publish_view(
    star: StarSchema, name: str, namespace: Namespace | None = None
) -> DataFrame:
    """Publish a view model and read it back from the catalog by name."""
    build = Build(star, namespace)
    build.publish(name)
    return build.namespace.read(name)


def store_table(
    star: StarSchema, name: str, namespace: Namespace | None = None
) -> DataFrame:
    """Overwrite a table model and read it back.

    Failed checks do not block the write. They are logged and can be retrieved with
    ``quality.audit.get_last_audit``.
    """
    build = Build(star, namespace)
    published_df = build.publish(name)
    if name in MODEL_CHECKS:
        result = audit(published_df, MODEL_CHECKS[name])
        record_audit(build.namespace, name, result)
        level = logging.WARNING if result.failed_checks else logging.INFO
        _log.log(level, "Stored %d rows in %s: %s", result.row_count, name, result)
    return MODELS[name].in_order(published_df)


def publish_staging_views(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Publish the eight staging views and profile each column as read through its view."""
    namespace = namespace or Namespace.scratch(spark)
    star = StarSchema(spark, location)

    def publish_and_profile(view: str) -> DataFrame:
        profile = profile_value_ranges(publish_view(star, view, namespace))
        return profile.select(F.lit(view).alias("view_name"), "*")

    return union_all(parallel_map(spark, publish_and_profile, STAGING_VIEWS))


def stg_tpch_regions(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Publish the sales regions with business column names."""
    return publish_view(StarSchema(spark, location), "stg_tpch_regions", namespace)


def stg_tpch_nations(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Publish the nations with business column names."""
    return publish_view(StarSchema(spark, location), "stg_tpch_nations", namespace)


def stg_tpch_customers(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Publish the customer accounts with business column names."""
    return publish_view(StarSchema(spark, location), "stg_tpch_customers", namespace)


def stg_tpch_suppliers(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Publish the suppliers with business column names."""
    return publish_view(StarSchema(spark, location), "stg_tpch_suppliers", namespace)


def stg_tpch_parts(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Publish the part catalog with business column names."""
    return publish_view(StarSchema(spark, location), "stg_tpch_parts", namespace)


def stg_tpch_partsupps(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Publish the supplier offers with business column names."""
    return publish_view(StarSchema(spark, location), "stg_tpch_partsupps", namespace)


def stg_tpch_orders(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Publish the order headers with business column names."""
    return publish_view(StarSchema(spark, location), "stg_tpch_orders", namespace)


def stg_tpch_lineitems(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Publish the order line items with business column names."""
    return publish_view(StarSchema(spark, location), "stg_tpch_lineitems", namespace)


def int_lineitem_revenue(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Publish the view of line items with their net and gross revenue."""
    return publish_view(StarSchema(spark, location), "int_lineitem_revenue", namespace)


def int_order_line_items_joined(
    spark: SparkSession,
    location: str,
    namespace: Namespace | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish the view of line items with revenue, order header fields and audit timestamps."""
    star = StarSchema.for_build(spark, location, namespace, run_time)
    return publish_view(star, "int_order_line_items_joined", namespace)


def int_partsupp_enriched(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Publish the view of offers enriched with part details and supplier name and geography."""
    return publish_view(StarSchema(spark, location), "int_partsupp_enriched", namespace)


def dim_nations(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Write the nation dimension, with each nation's region."""
    return store_table(StarSchema(spark, location), "dim_nations", namespace)


def dim_customers(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Write the customer dimension, with nation and region names."""
    return store_table(StarSchema(spark, location), "dim_customers", namespace)


def dim_suppliers(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Write the supplier dimension, with nation and region names."""
    return store_table(StarSchema(spark, location), "dim_suppliers", namespace)


def dim_parts(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Write the part dimension."""
    return store_table(StarSchema(spark, location), "dim_parts", namespace)


def fct_order_line_items(
    spark: SparkSession,
    location: str,
    namespace: Namespace | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write the line item fact table, with revenue, order header fields and audit timestamps."""
    star = StarSchema.for_build(spark, location, namespace, run_time)
    return store_table(star, "fct_order_line_items", namespace)


def fct_orders(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Write the order fact table: each order header with its line count, quantity and revenue."""
    return store_table(StarSchema(spark, location), "fct_orders", namespace)


def mart_sales_by_nation_quarter(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Write the sales report: orders, customers and revenue per customer nation and quarter."""
    return store_table(
        StarSchema(spark, location), "mart_sales_by_nation_quarter", namespace
    )


def mart_part_supply_by_nation(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Write the procurement report: suppliers, stock and costs per part and supplier nation."""
    return store_table(
        StarSchema(spark, location), "mart_part_supply_by_nation", namespace
    )


def sales_report_from_narrow_sources(spark: SparkSession, location: str) -> DataFrame:
    """Compute the sales report from unprefixed sources with fewer columns and different types."""
    name = "mart_sales_by_nation_quarter"
    return MODELS[name].in_order(StarSchema(spark, location, prefix="")[name])
