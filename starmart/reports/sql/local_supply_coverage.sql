SELECT nation_name, count(DISTINCT part_key) AS part_count,
       count(DISTINCT part_key) FILTER (cost IS NOT NULL) AS local_part_count,
       sum(quantity) AS total_quantity, sum(if(cost IS NULL, 0, quantity)) AS local_quantity,
       coalesce(sum(quantity::DECIMAL(20, 2) * cost), 0) AS local_cost,
       local_quantity / total_quantity AS local_share
FROM fct_order_line_items
JOIN dim_customers USING (customer_key)
LEFT JOIN (
    SELECT part_key, nation_name, min(supply_cost) AS cost FROM int_partsupp_enriched
    WHERE available_quantity > 0 AND supply_cost > 0 GROUP BY ALL
) USING (part_key, nation_name)
WHERE part_key IS NOT NULL AND nation_name IS NOT NULL AND quantity > 0
GROUP BY nation_name
