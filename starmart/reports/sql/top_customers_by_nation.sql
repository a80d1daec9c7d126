SELECT nation_name, order_year,
       row_number() OVER (market ORDER BY net_revenue DESC, customer_key)::INT AS revenue_rank,
       customer_key, order_count, net_revenue,
       net_revenue / nullif(sum(net_revenue) OVER market, 0) AS revenue_share
FROM (
    SELECT nation_name, order_year, customer_key, count(DISTINCT order_key) AS order_count,
           sum(net_revenue) AS net_revenue
    FROM customer_orders
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL AND net_revenue IS NOT NULL
    GROUP BY ALL)
WINDOW market AS (PARTITION BY nation_name, order_year)
QUALIFY revenue_rank <= 10
