SELECT nation_name, region_name, order_quarter, count(DISTINCT customer_key) AS customer_count,
       count(DISTINCT coalesce(group_key, customer_key)) AS firm_count
FROM customer_orders LEFT JOIN duplicate_customer_groups USING (customer_key)
GROUP BY ALL
