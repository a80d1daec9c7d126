SELECT day AS backlog_date, count(order_date) AS open_lines,
       count(DISTINCT order_key) AS open_orders,
       coalesce(sum(net_revenue), 0) AS open_revenue
FROM reporting_days
LEFT JOIN fct_order_line_items ON order_date <= day AND coalesce(ship_date, DATE 'infinity') > day
GROUP BY ALL
