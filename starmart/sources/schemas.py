"""Declared source schemas: the source name, business name and data type of each column."""

from dataclasses import dataclass

AMOUNT = "decimal(12,2)"


@dataclass(frozen=True)
class Field:
    """A source column. Optional columns are filled with nulls when missing from the input."""

    stored: str
    staged: str
    kind: str
    optional: bool = False


@dataclass(frozen=True)
class Source:
    """A source table. Extract tables share a name prefix; logs and raw files don't."""

    name: str
    fields: tuple[Field, ...]
    in_extract: bool = True

    @property
    def schema(self) -> str:
        """The schema as a DDL string with source column names."""
        return ", ".join(f"{field.stored} {field.kind}" for field in self.fields)

    @property
    def staged_schema(self) -> str:
        """The schema as a DDL string with business column names."""
        return ", ".join(f"{field.staged} {field.kind}" for field in self.fields)

    @property
    def stored_names(self) -> list[str]:
        """The column names used in the source."""
        return [field.stored for field in self.fields]

    @property
    def staged_names(self) -> list[str]:
        """The business column names used in the mart."""
        return [field.staged for field in self.fields]


def _identity_fields(**dtypes: str) -> tuple[Field, ...]:
    return tuple(Field(name, name, dtype) for name, dtype in dtypes.items())


REGION = Source(
    "region",
    (
        Field("r_regionkey", "region_key", "bigint"),
        Field("r_name", "region_name", "string"),
        Field("r_comment", "region_comment", "string", optional=True),
    ),
)

NATION = Source(
    "nation",
    (
        Field("n_nationkey", "nation_key", "bigint"),
        Field("n_name", "nation_name", "string"),
        Field("n_regionkey", "region_key", "bigint"),
        Field("n_comment", "nation_comment", "string", optional=True),
    ),
)

CUSTOMER = Source(
    "customer",
    (
        Field("c_custkey", "customer_key", "bigint"),
        Field("c_name", "customer_name", "string"),
        Field("c_address", "customer_address", "string", optional=True),
        Field("c_nationkey", "nation_key", "bigint"),
        Field("c_phone", "customer_phone", "string", optional=True),
        Field("c_acctbal", "account_balance", AMOUNT),
        Field("c_mktsegment", "market_segment", "string"),
        Field("c_comment", "customer_comment", "string", optional=True),
    ),
)

SUPPLIER = Source(
    "supplier",
    (
        Field("s_suppkey", "supplier_key", "bigint"),
        Field("s_name", "supplier_name", "string"),
        Field("s_address", "supplier_address", "string", optional=True),
        Field("s_nationkey", "nation_key", "bigint"),
        Field("s_phone", "supplier_phone", "string", optional=True),
        Field("s_acctbal", "account_balance", AMOUNT),
        Field("s_comment", "supplier_comment", "string", optional=True),
    ),
)

PART = Source(
    "part",
    (
        Field("p_partkey", "part_key", "bigint"),
        Field("p_name", "part_name", "string"),
        Field("p_mfgr", "manufacturer", "string", optional=True),
        Field("p_brand", "brand", "string"),
        Field("p_type", "part_type", "string"),
        Field("p_size", "part_size", "int"),
        Field("p_container", "container", "string", optional=True),
        Field("p_retailprice", "retail_price", AMOUNT),
        Field("p_comment", "part_comment", "string", optional=True),
    ),
)

PARTSUPP = Source(
    "partsupp",
    (
        Field("ps_partkey", "part_key", "bigint"),
        Field("ps_suppkey", "supplier_key", "bigint"),
        Field("ps_availqty", "available_quantity", "bigint"),
        Field("ps_supplycost", "supply_cost", AMOUNT),
        Field("ps_comment", "partsupp_comment", "string", optional=True),
    ),
)

ORDERS = Source(
    "orders",
    (
        Field("o_orderkey", "order_key", "bigint"),
        Field("o_custkey", "customer_key", "bigint"),
        Field("o_orderstatus", "order_status", "string"),
        Field("o_totalprice", "total_price", AMOUNT),
        Field("o_orderdate", "order_date", "date"),
        Field("o_orderpriority", "order_priority", "string"),
        Field("o_clerk", "clerk_name", "string", optional=True),
        Field("o_shippriority", "ship_priority", "int", optional=True),
        Field("o_comment", "order_comment", "string", optional=True),
    ),
)

LINEITEM = Source(
    "lineitem",
    (
        Field("l_orderkey", "order_key", "bigint"),
        Field("l_partkey", "part_key", "bigint"),
        Field("l_suppkey", "supplier_key", "bigint"),
        Field("l_linenumber", "line_number", "int"),
        Field("l_quantity", "quantity", AMOUNT),
        Field("l_extendedprice", "extended_price", AMOUNT),
        Field("l_discount", "discount_pct", AMOUNT),
        Field("l_tax", "tax_pct", AMOUNT),
        Field("l_returnflag", "return_flag", "string"),
        Field("l_linestatus", "line_status", "string"),
        Field("l_shipdate", "ship_date", "date"),
        Field("l_commitdate", "commit_date", "date", optional=True),
        Field("l_receiptdate", "receipt_date", "date", optional=True),
        Field("l_shipinstruct", "ship_instruction", "string", optional=True),
        Field("l_shipmode", "ship_mode", "string", optional=True),
        Field("l_comment", "line_comment", "string", optional=True),
    ),
)

# CDC feeds carry the full after-image for inserts (I) and updates (U), and the key for deletes (D).
_CHANGE_FIELDS = _identity_fields(
    change_id="bigint", op="string", changed_at="timestamp", received_at="timestamp"
)

LINE_FEED = Source("line_feed", _CHANGE_FIELDS + LINEITEM.fields, in_extract=False)

CUSTOMER_FEED = Source(
    "customer_feed", _CHANGE_FIELDS + CUSTOMER.fields, in_extract=False
)

OFFER_FILES = Source(
    "offer_files",
    _identity_fields(
        record_id="bigint",
        file_name="string",
        received_at="timestamp",
        raw_line="string",
    ),
    in_extract=False,
)

# Order headers as written by the nightly loads, including any data quality issues they introduced.
LOADED_ORDERS = Source("loaded_orders", ORDERS.fields, in_extract=False)

CREW_PAYLOADS = Source(
    "crew_payloads",
    _identity_fields(
        fetch_id="bigint", fetched_at="timestamp", http_status="int", body="string"
    ),
    in_extract=False,
)

EXTRACT_SOURCES = (REGION, NATION, CUSTOMER, SUPPLIER, PART, PARTSUPP, ORDERS, LINEITEM)

SOURCES = {
    source.name: source
    for source in (
        *EXTRACT_SOURCES,
        LINE_FEED,
        CUSTOMER_FEED,
        OFFER_FILES,
        LOADED_ORDERS,
        CREW_PAYLOADS,
    )
}
