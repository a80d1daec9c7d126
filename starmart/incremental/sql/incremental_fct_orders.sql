SELECT header.* REPLACE (n AS line_item_count, units::DECIMAL(22, 2) AS total_quantity,
                         net::DECIMAL(36, 4) AS net_revenue, gross AS gross_revenue)
FROM fct_orders AS header
LEFT JOIN (
    SELECT order_key, count(*) AS n, sum(quantity) AS units, sum(net_revenue) AS net,
           sum(gross_revenue) AS gross
    FROM merge_line_changes GROUP BY ALL
) USING (order_key)
