SELECT geo_level, time_level, region_name, nation_name, period_start,
       count(DISTINCT order_key) AS order_count, count(DISTINCT customer_key) AS customer_count,
       sum(net_revenue) AS net_revenue
FROM orders_at_every_level GROUP BY ALL
