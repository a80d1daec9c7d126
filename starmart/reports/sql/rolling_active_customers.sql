SELECT region_name, day AS window_end, count(DISTINCT customer_key) AS active_customers,
       coalesce(sum(net_revenue), 0) AS net_revenue
FROM reporting_days JOIN customer_orders ON order_date BETWEEN day - 89 AND day
GROUP BY ALL
