"""Data quality expectations. These are declarations only; other modules evaluate them."""

from dataclasses import dataclass

from starmart.sources import schemas


@dataclass(frozen=True)
class Check:
    """A data quality check on one column of a model."""

    name: str
    column: str

    def __str__(self) -> str:
        return f"{self.name}({self.column})"


def not_null(*columns: str) -> tuple[Check, ...]:
    """Declare a not-null check for each column."""
    return tuple(Check("not_null", column) for column in columns)


def primary_key(column: str) -> tuple[Check, ...]:
    """Declare uniqueness and not-null checks for a primary key column."""
    return (Check("unique", column), *not_null(column))


# A model that fails any of these checks blocks all downstream models.
MODEL_CHECKS: dict[str, tuple[Check, ...]] = {
    "stg_tpch_regions": primary_key("region_key"),
    "stg_tpch_nations": primary_key("nation_key"),
    "stg_tpch_customers": primary_key("customer_key"),
    "stg_tpch_suppliers": primary_key("supplier_key"),
    "stg_tpch_parts": primary_key("part_key"),
    "stg_tpch_orders": primary_key("order_key"),
    "stg_tpch_lineitems": not_null("order_key"),
    "int_lineitem_revenue": not_null("order_key", "line_number"),
    "int_order_line_items_joined": not_null("order_key", "line_number"),
    "int_partsupp_enriched": not_null("part_key", "supplier_key"),
    "dim_nations": primary_key("nation_key"),
    "dim_customers": primary_key("customer_key"),
    "dim_suppliers": primary_key("supplier_key"),
    "dim_parts": primary_key("part_key"),
    "fct_order_line_items": not_null("order_key", "line_number"),
    "fct_orders": primary_key("order_key"),
}

# The composite keys that define each model's expected grain.
COMPOSITE_GRAINS = {
    "fct_order_line_items": ("order_key", "line_number"),
    "int_partsupp_enriched": ("part_key", "supplier_key"),
}

_COMPOSITE_SOURCE_KEYS = {
    schemas.PARTSUPP: ["ps_partkey", "ps_suppkey"],
    schemas.LINEITEM: ["l_orderkey", "l_linenumber"],
}


def get_source_key(source: schemas.Source) -> list[str]:
    """Return the stored column names of a source table's expected primary key."""
    return _COMPOSITE_SOURCE_KEYS.get(source, source.stored_names[:1])


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key between two sources, using stored column names."""

    child: schemas.Source
    foreign_key: str
    parent: schemas.Source
    key: str


FOREIGN_KEYS = (
    ForeignKey(schemas.NATION, "n_regionkey", schemas.REGION, "r_regionkey"),
    ForeignKey(schemas.CUSTOMER, "c_nationkey", schemas.NATION, "n_nationkey"),
    ForeignKey(schemas.SUPPLIER, "s_nationkey", schemas.NATION, "n_nationkey"),
    ForeignKey(schemas.ORDERS, "o_custkey", schemas.CUSTOMER, "c_custkey"),
    ForeignKey(schemas.LINEITEM, "l_orderkey", schemas.ORDERS, "o_orderkey"),
    ForeignKey(schemas.LINEITEM, "l_partkey", schemas.PART, "p_partkey"),
    ForeignKey(schemas.LINEITEM, "l_suppkey", schemas.SUPPLIER, "s_suppkey"),
    ForeignKey(schemas.PARTSUPP, "ps_partkey", schemas.PART, "p_partkey"),
    ForeignKey(schemas.PARTSUPP, "ps_suppkey", schemas.SUPPLIER, "s_suppkey"),
)

# Accepted values for categorical columns, as defined by the source systems.
ACCEPTED_VALUES = {
    schemas.CUSTOMER: {
        "c_mktsegment": ("CONSTRUCTION", "INDUSTRY", "INTERIORS", "RETAIL", "VEHICLES"),
    },
    schemas.ORDERS: {
        "o_orderstatus": ("F", "O", "P"),
        "o_orderpriority": ("1-RUSH", "2-FAST", "3-NORMAL", "4-FLEXIBLE", "5-NO HURRY"),
    },
    schemas.LINEITEM: {
        "l_returnflag": ("A", "N", "R"),
        "l_linestatus": ("F", "O"),
        "l_shipmode": (
            "AIR CARGO",
            "BARGE",
            "EXPRESS",
            "PARCEL",
            "ROAD",
            "SEA",
            "TRAIN",
        ),
    },
}
