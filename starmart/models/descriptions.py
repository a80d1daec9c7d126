"""Model and column descriptions, which builds store as catalog comments."""

from collections.abc import Sequence

from starmart.storage.catalog import RelationDescription

GRAINS = {
    "stg_tpch_regions": "One extracted sales region.",
    "stg_tpch_nations": "One extracted country.",
    "stg_tpch_customers": "One extracted customer account, not cleaned.",
    "stg_tpch_suppliers": "One extracted supplier, not cleaned.",
    "stg_tpch_parts": "One extracted entry of the part catalog.",
    "stg_tpch_partsupps": "One extracted offer of a part by a supplier.",
    "stg_tpch_orders": "One extracted order header.",
    "stg_tpch_lineitems": "One extracted order line.",
    "int_lineitem_revenue": "One order line with its revenue, be it open, returned or a credit.",
    "int_order_line_items_joined": "One priced order line with each header of its order, or none.",
    "int_partsupp_enriched": "One offer with its part and with its supplier's name and location.",
    "dim_nations": "One country with its sales region, which is null if it is unknown.",
    "dim_customers": "One customer account with its current country and region.",
    "dim_suppliers": "One supplier with its country and region.",
    "dim_parts": "One part of the catalog.",
    "fct_order_line_items": "One order line with its revenue, header fields and audit times.",
    "fct_orders": "One order header with the totals of its lines, which are null without lines.",
    "mart_sales_by_nation_quarter": "The orders of one customer country in one calendar quarter.",
    "mart_part_supply_by_nation": "The offers for one part from the suppliers of one country.",
}

# A column name has the same meaning in every model.
COLUMN_DESCRIPTIONS = {
    "region_key": "Identifies the sales region.",
    "region_name": "The sales region that the country belongs to.",
    "region_comment": "Free text about the region.",
    "nation_key": "Identifies the country.",
    "nation_name": "The country; for sales the customer's, and for offers the supplier's.",
    "nation_comment": "Free text about the country.",
    "customer_key": "Identifies the customer account. One firm may have several.",
    "customer_name": "The name under which the account is registered.",
    "customer_address": "The account's postal address, as entered.",
    "customer_phone": "The account's phone number, in any format.",
    "account_balance": "The balance of the account, which may be negative.",
    "market_segment": "The code of the customer's line of business.",
    "customer_comment": "Free text about the account.",
    "supplier_key": "Identifies the supplier.",
    "supplier_name": "The name under which the supplier is registered.",
    "supplier_address": "The supplier's postal address, as entered.",
    "supplier_phone": "The supplier's phone number, in any format.",
    "supplier_comment": "Free text about the supplier.",
    "part_key": "Identifies the part.",
    "part_name": "What the catalog calls the part. Several parts may share a name.",
    "manufacturer": "Who makes the part.",
    "brand": "The brand under which the part is sold.",
    "part_type": "The part's category in the catalog.",
    "part_size": "The part's size class.",
    "container": "The packaging in which the part is shipped.",
    "retail_price": "The list price of one unit.",
    "part_comment": "Free text about the part.",
    "available_quantity": "The units that the supplier has in stock.",
    "supply_cost": "What the supplier asks for one unit.",
    "partsupp_comment": "Free text about the offer.",
    "order_key": "Identifies the order.",
    "order_status": "F if all lines are shipped, O if all are open, P if there are both.",
    "total_price": "The amount billed for the order, with tax.",
    "order_date": "The day on which the order was placed.",
    "order_priority": "How urgent the order is, from 1 for the most to 5 for the least.",
    "clerk_name": "Who entered the order.",
    "ship_priority": "The order's rank for dispatch.",
    "order_comment": "Free text about the order.",
    "line_number": "The line's position within its order.",
    "quantity": "The units ordered; fractions occur, and credits are negative.",
    "extended_price": "The price of all units of the line, before discount and tax.",
    "discount_pct": "The discount as a fraction, so 0.05 is five percent.",
    "tax_pct": "The tax rate as a fraction, so 0.05 is five percent.",
    "return_flag": "A if the goods were accepted, R if returned, N if not received yet.",
    "line_status": "F if the line is shipped, O while it is open.",
    "ship_date": "The day on which the line was shipped; null while it is open.",
    "commit_date": "The day by which the goods were promised to arrive.",
    "receipt_date": "The day on which the goods arrived; null until then.",
    "ship_instruction": "How the goods are to be handed over.",
    "ship_mode": "The means of transport.",
    "line_comment": "Free text about the line.",
    "net_revenue": "The price after discount and before tax, summed over the row's lines.",
    "gross_revenue": "The price after discount and with tax, summed over the row's lines.",
    "created_dttm": "The run time of the build or merge that first wrote the line.",
    "updated_dttm": "The run time of the build or merge that last wrote the line.",
    "line_item_count": "The number of the order's rows in the line fact.",
    "total_quantity": "The units of all lines of the order.",
    "order_quarter": "The first day of the calendar quarter of the orders; null if undated.",
    "order_count": "The number of distinct orders, also those without lines.",
    "customer_count": "The number of distinct ordering accounts. It cannot be added up.",
    "avg_order_value": "Net revenue divided by the number of orders, to six places.",
    "supplier_count": "The number of distinct suppliers that offer the part.",
    "total_available_quantity": "The stock of all offers together.",
    "min_supply_cost": "The lowest cost of a unit among the offers.",
    "avg_supply_cost": "The mean cost of a unit over the offers, not weighted by stock.",
    "max_supply_cost": "The highest cost of a unit among the offers.",
}


def describe_model(model_name: str, columns: Sequence[str]) -> RelationDescription:
    """Return the descriptions of a model and its columns. Unlisted columns get an empty string."""
    return RelationDescription(
        GRAINS[model_name],
        {column: COLUMN_DESCRIPTIONS.get(column, "") for column in columns},
    )
