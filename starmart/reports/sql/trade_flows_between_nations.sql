SELECT *, net_revenue / nullif(sum(net_revenue) OVER (PARTITION BY customer_nation, order_year), 0)
           AS market_share
FROM (
    SELECT s.nation_name AS supplier_nation, c.nation_name AS customer_nation,
           year(order_date)::INT AS order_year, count(*) AS line_count,
               sum(net_revenue) AS net_revenue
    FROM fct_order_line_items
    LEFT JOIN dim_suppliers AS s USING (supplier_key)
    LEFT JOIN dim_customers AS c USING (customer_key)
    GROUP BY ALL)
