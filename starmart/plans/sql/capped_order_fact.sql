SELECT header.* REPLACE (net::DECIMAL(36, 4) AS net_revenue, gross AS gross_revenue)
FROM fct_orders AS header
LEFT JOIN (
    SELECT order_key, sum(net_revenue) AS net, sum(gross_revenue) AS gross
    FROM capped_line_fact GROUP BY ALL
) USING (order_key)
