SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderdate AS order_date,
       o_orderstatus AS order_status, o_orderpriority AS order_priority, o_clerk AS clerk_name,
       o_totalprice AS total_price, n AS line_item_count, units::DECIMAL(22, 2) AS total_quantity,
       net::DECIMAL(36, 4) AS net_revenue, gross AS gross_revenue
FROM src_orders
LEFT JOIN (
    SELECT order_key, count(*), sum(quantity), sum(net_revenue), sum(gross_revenue)
    FROM fct_order_line_items GROUP BY ALL
) AS totals (key, n, units, net, gross) ON key = o_orderkey
