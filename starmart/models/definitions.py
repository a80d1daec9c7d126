"""Model registry: each model's dependencies and materialization."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.models import dimensions, facts, intermediate, summaries
from starmart.sources import schemas
from starmart.storage.table import Partitioning


@dataclass(frozen=True)
class StagingView:
    """A view that renames a source's columns to business names."""

    source: schemas.Source
    parents: ClassVar[tuple[str, ...]] = ()
    stored_as: ClassVar[str] = "view"


@dataclass(frozen=True)
class IntermediateView:
    """A view over other views. ``settings`` lists the build settings passed to its query."""

    parents: tuple[str, ...]
    query: Callable[..., str]
    settings: tuple[str, ...] = ()
    stored_as: ClassVar[str] = "view"


@dataclass(frozen=True)
class MartTable:
    """A materialized model. ``control_column`` is summed as a control total for reconciling loads.

    If ``gather`` is false, the tasks of the final join write it directly; see ``Table.replace``.
    """

    parents: tuple[str, ...]
    compute: Callable[..., DataFrame]
    control_column: str | None = None
    partitioning: Partitioning | None = None
    sorted_by: tuple[str, ...] = ()
    gather: bool = True
    stored_as: ClassVar[str] = "table"

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort globally by ``sorted_by``, with nulls last."""
        return (
            df.orderBy(*map(F.asc_nulls_last, self.sorted_by)) if self.sorted_by else df
        )

    def for_storage(self, df: DataFrame) -> DataFrame:
        """Sort within partitions only, since a scan would not preserve a global sort order."""
        sort_columns = [F.asc_nulls_last(column) for column in self.sorted_by]
        return df.sortWithinPartitions(*sort_columns) if sort_columns else df


Model = StagingView | IntermediateView | MartTable

# In topological order: every model is listed after its parents.
MODELS: dict[str, Model] = {
    "stg_tpch_regions": StagingView(schemas.REGION),
    "stg_tpch_nations": StagingView(schemas.NATION),
    "stg_tpch_customers": StagingView(schemas.CUSTOMER),
    "stg_tpch_suppliers": StagingView(schemas.SUPPLIER),
    "stg_tpch_parts": StagingView(schemas.PART),
    "stg_tpch_partsupps": StagingView(schemas.PARTSUPP),
    "stg_tpch_orders": StagingView(schemas.ORDERS),
    "stg_tpch_lineitems": StagingView(schemas.LINEITEM),
    "int_lineitem_revenue": IntermediateView(
        ("stg_tpch_lineitems",), intermediate.line_revenue_sql, settings=("rule",)
    ),
    "int_order_line_items_joined": IntermediateView(
        ("int_lineitem_revenue", "stg_tpch_orders"),
        intermediate.lines_with_orders_sql,
        settings=("run_time",),
    ),
    "int_partsupp_enriched": IntermediateView(
        (
            "stg_tpch_partsupps",
            "stg_tpch_parts",
            "stg_tpch_suppliers",
            "stg_tpch_nations",
            "stg_tpch_regions",
        ),
        intermediate.enriched_offers_sql,
    ),
    "dim_nations": MartTable(
        ("stg_tpch_nations", "stg_tpch_regions"), dimensions.nation_dimension
    ),
    "dim_customers": MartTable(
        ("stg_tpch_customers", "dim_nations"),
        dimensions.customer_dimension,
        "account_balance",
    ),
    "dim_suppliers": MartTable(
        ("stg_tpch_suppliers", "dim_nations"),
        dimensions.supplier_dimension,
        "account_balance",
    ),
    "dim_parts": MartTable(
        ("stg_tpch_parts",), dimensions.part_dimension, "retail_price"
    ),
    "fct_order_line_items": MartTable(
        ("int_order_line_items_joined",),
        facts.line_fact,
        "net_revenue",
        facts.BY_ORDER_QUARTER,
        gather=False,
    ),
    "fct_orders": MartTable(
        ("stg_tpch_orders", "fct_order_line_items"),
        facts.order_fact,
        "net_revenue",
        facts.BY_ORDER_QUARTER,
        gather=False,
    ),
    "mart_sales_by_nation_quarter": MartTable(
        ("fct_orders", "dim_customers"),
        summaries.sales_by_nation_quarter,
        "net_revenue",
        sorted_by=summaries.SALES_GRAIN,
    ),
    "mart_part_supply_by_nation": MartTable(
        ("int_partsupp_enriched",),
        summaries.part_supply_by_nation,
        "total_available_quantity",
        sorted_by=("part_key", "nation_name"),
    ),
}

STAGING_VIEWS = [
    name for name, model in MODELS.items() if isinstance(model, StagingView)
]
TABLES = [name for name, model in MODELS.items() if isinstance(model, MartTable)]


def with_descendants(names: Iterable[str]) -> list[str]:
    """Return the named models and all their downstream models, in topological order."""
    selected = set(names)
    unknown = selected - MODELS.keys()
    if unknown:
        raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}")
    for name, model in MODELS.items():
        if selected.intersection(model.parents):
            selected.add(name)
    return [name for name in MODELS if name in selected]
