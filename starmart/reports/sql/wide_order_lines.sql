SELECT order_key, line_number, order_date, customer_key, part_key, supplier_key, quantity,
       net_revenue, gross_revenue, customer_name, market_segment,
       c.nation_name AS customer_nation, c.region_name AS customer_region, part_name, brand,
       part_type, supplier_name, s.nation_name AS supplier_nation, s.region_name AS supplier_region
FROM fct_order_line_items
LEFT JOIN dim_customers AS c USING (customer_key)
LEFT JOIN dim_parts USING (part_key)
LEFT JOIN dim_suppliers AS s USING (supplier_key)
