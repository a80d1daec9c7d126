SELECT nation_name, region_name, date_trunc('quarter', o_orderdate)::DATE AS order_quarter,
       count(*) AS line_count, count(DISTINCT order_key) AS order_count,
       count(DISTINCT o_custkey) AS customer_count,
       sum(net_revenue) AS net_revenue, sum(gross_revenue) AS gross_revenue
FROM int_lineitem_revenue
JOIN src_orders ON o_orderkey = order_key
LEFT JOIN dim_customers ON customer_key = o_custkey
GROUP BY ALL
