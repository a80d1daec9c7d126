SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY net_revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM (
    SELECT customer_key, (DATE '2025-01-01' - max(order_date))::INT AS recency_days,
           count(DISTINCT order_key) AS order_count, coalesce(sum(net_revenue), 0) AS net_revenue
    FROM fct_orders WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
