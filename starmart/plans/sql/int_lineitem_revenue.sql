SELECT order_key, line_number, part_key, supplier_key, quantity, extended_price, discount_pct,
       tax_pct, return_flag, line_status, ship_date,
       (extended_price::DECIMAL(20, 2) * (1 - discount_pct))::DECIMAL(26, 4) AS net_revenue,
       (net_revenue * (1 + tax_pct))::DECIMAL(38, 6) AS gross_revenue
FROM stg_tpch_lineitems
