SELECT *,
       (((abs(net_revenue) * 2000000)::HUGEINT + order_count) // nullif(2 * order_count, 0)
        * sign(net_revenue) * 0.000001)::DECIMAL(38, 6) AS avg_order_value,
       net_revenue / nullif(sum(net_revenue) OVER (PARTITION BY region_name, order_quarter), 0)
           AS revenue_share
FROM (
    SELECT market_segment, region_name, order_quarter, count(DISTINCT order_key) AS order_count,
           count(DISTINCT customer_key) AS customer_count, sum(net_revenue) AS net_revenue
    FROM customer_orders GROUP BY ALL)
