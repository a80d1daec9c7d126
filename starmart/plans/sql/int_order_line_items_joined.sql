SELECT order_key, line_number, o_custkey AS customer_key, part_key, supplier_key,
       o_orderdate AS order_date, o_orderstatus AS order_status, o_orderpriority AS order_priority,
       line.* EXCLUDE (order_key, line_number, part_key, supplier_key),
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_dttm, created_dttm AS updated_dttm
FROM int_lineitem_revenue AS line
LEFT JOIN src_orders ON o_orderkey = order_key
