SELECT region_name, order_year, n AS value_count, sorted[(n * 50 + 99) // 100] AS p50,
       sorted[(n * 90 + 99) // 100] AS p90, sorted[(n * 99 + 99) // 100] AS p99,
       sorted[n] AS max_value
FROM (
    SELECT region_name, order_year, count(*) AS n, list_sort(list(net_revenue)) AS sorted
    FROM customer_orders WHERE net_revenue IS NOT NULL GROUP BY ALL)
