"""The intermediate models.

These are published as catalog views, which must be defined in SQL. Each model is therefore a
function that builds a query from its input names; ``apply_sql`` runs that query on DataFrames.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from starmart.functions.dates import timestamp_sql
from starmart.models.revenue import STANDARD_RULE, RevenueRule
from starmart.models.widths import DEFAULT_BIT_WIDTHS
from starmart.operators.joins import join_parent, salt_join_inputs
from starmart.operators.packed import PackedRows

_LINE_DETAILS = "quantity, extended_price, discount_pct, tax_pct, return_flag, line_status, ship_date"
_SUPPLIER_DETAILS = ("supplier_name", "nation_name", "region_name")
_ENRICHED_OFFER = (
    *("part_key", "supplier_key", "available_quantity", "supply_cost"),
    *("part_name", "brand", "part_type"),
    *_SUPPLIER_DETAILS,
)


def line_revenue_sql(lines: str, rule: RevenueRule = STANDARD_RULE) -> str:
    """Build SQL that adds revenue to all staged lines, including open, returned and credit ones."""
    return f"""
        SELECT order_key, line_number, part_key, supplier_key, {_LINE_DETAILS},
               {rule.net_sql} AS net_revenue, {rule.gross_sql} AS gross_revenue
        FROM {lines}"""


def lines_with_orders_sql(
    priced_lines: str,
    orders: str,
    run_time: datetime,
    keys: Sequence[str] = ("order_key",),
) -> str:
    """Build SQL that joins lines to order headers and sets both audit columns to ``run_time``."""
    return _with_audit_columns_sql(
        f"{priced_lines} LEFT JOIN {orders} USING ({', '.join(keys)})", run_time
    )


def _with_audit_columns_sql(joined: str, run_time: datetime) -> str:
    run_time_sql = timestamp_sql(run_time)
    return f"""
        SELECT order_key, line_number, customer_key, part_key, supplier_key,
               order_date, order_status, order_priority, {_LINE_DETAILS},
               net_revenue, gross_revenue, {run_time_sql} AS created_dttm, {run_time_sql} AS updated_dttm
        FROM {joined}"""


def enriched_offers_sql(
    offers: str, parts: str, suppliers: str, nations: str, regions: str
) -> str:
    """Build SQL that enriches offers with part and supplier attributes.

    Suppliers are joined to nations and regions before the join to the much larger offers table.
    """
    return f"""
        SELECT {", ".join(_ENRICHED_OFFER)}
        FROM {offers}
        LEFT JOIN (
            SELECT supplier_key, {", ".join(_SUPPLIER_DETAILS)}
            FROM {suppliers}
            LEFT JOIN {nations} USING (nation_key)
            LEFT JOIN {regions} USING (region_key)
        ) USING (supplier_key)
        LEFT JOIN {parts} USING (part_key)"""


def apply_sql(query: Callable[..., str], *inputs: DataFrame, **settings) -> DataFrame:
    """Run a model's query on batch or streaming DataFrames from the same session."""
    named_inputs = {f"input_{index}": df for index, df in enumerate(inputs)}
    placeholders = ("{" + name + "}" for name in named_inputs)
    return inputs[0].sparkSession.sql(query(*placeholders, **settings), **named_inputs)


def with_line_revenue(lines: DataFrame, rule: RevenueRule = STANDARD_RULE) -> DataFrame:
    """Return staged lines with their net and gross revenue."""
    return apply_sql(line_revenue_sql, lines, rule=rule)


def join_lines_with_orders(
    priced_lines: DataFrame,
    orders: DataFrame,
    run_time: datetime,
    rule: RevenueRule | None = None,
) -> DataFrame:
    """Join priced lines to their order headers to produce line fact rows.

    For a full extract, pass the ``rule`` used to price the lines. They are then shuffled once,
    bit-packed and without the revenue columns, which are recomputed after the join.
    """
    if rule is None:
        *salted_inputs, join_keys = salt_join_inputs(priced_lines, orders, "order_key")
        return apply_sql(
            lines_with_orders_sql, *salted_inputs, run_time=run_time, keys=join_keys
        )
    packed = PackedRows(
        priced_lines.drop("net_revenue", "gross_revenue"),
        DEFAULT_BIT_WIDTHS,
        ["order_key"],
    )
    joined = packed.unpack(join_parent(packed.rows, orders, "order_key", shuffled=True))
    return apply_sql(_with_audit_columns_sql, rule.priced(joined), run_time=run_time)


def enriched_offers(
    offers: DataFrame, parts: DataFrame, enriched_suppliers: DataFrame
) -> DataFrame:
    """Return the same rows as ``enriched_offers_sql``, spreading skewed join keys across tasks."""
    suppliers = enriched_suppliers.select("supplier_key", *_SUPPLIER_DETAILS)
    joined = join_parent(offers, suppliers, "supplier_key", shuffled=True)
    # Per-part reports reuse this shuffle, so part text columns are never shuffled with the offers.
    return join_parent(joined, parts, "part_key", shuffled=True).select(
        *_ENRICHED_OFFER
    )
