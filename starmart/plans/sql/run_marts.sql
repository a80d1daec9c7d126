SELECT model, row_count, control_total::DECIMAL(38, 4) AS control_total
FROM (
    SELECT 'dim_nations', count(*), NULL FROM dim_nations
    UNION ALL SELECT 'dim_customers', count(*), sum(account_balance)::VARCHAR FROM dim_customers
    UNION ALL SELECT 'dim_suppliers', count(*), sum(account_balance)::VARCHAR FROM dim_suppliers
    UNION ALL SELECT 'dim_parts', count(*), sum(retail_price)::VARCHAR FROM dim_parts
    UNION ALL SELECT 'fct_order_line_items', count(*), sum(net_revenue)::VARCHAR
    FROM fct_order_line_items
    UNION ALL SELECT 'fct_orders', count(*), sum(net_revenue)::VARCHAR FROM fct_orders
    UNION ALL SELECT 'mart_sales_by_nation_quarter', count(*), sum(net_revenue)::VARCHAR
    FROM mart_sales_by_nation_quarter
    UNION ALL SELECT 'mart_part_supply_by_nation', count(*), sum(total_available_quantity)::VARCHAR
    FROM mart_part_supply_by_nation
) AS totals (model, row_count, control_total)
