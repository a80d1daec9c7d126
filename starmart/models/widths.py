"""Bit widths for typical values of the fact columns, measured in each column's smallest unit.

Used to bit-pack rows for large shuffles; see ``PackedRows``. Out-of-range values are still
handled correctly but take more space.
"""

DEFAULT_BIT_WIDTHS = {
    "order_key": 32,
    "line_number": 6,
    "customer_key": 26,
    "part_key": 26,
    "supplier_key": 24,
    "order_date": 15,
    "ship_date": 15,
    "quantity": 14,
    "extended_price": 24,
    "discount_pct": 5,
    "tax_pct": 5,
    "net_revenue": 32,
    "gross_revenue": 38,
    "total_price": 26,
    "line_item_count": 6,
    "total_quantity": 17,
}
