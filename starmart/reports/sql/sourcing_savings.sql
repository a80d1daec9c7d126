SELECT supplier_key, count(DISTINCT part_key) AS part_count,
       count(DISTINCT part_key) FILTER (cost > lowest) AS dearer_parts,
       sum(quantity::DECIMAL(20, 2) * cost) AS actual_cost,
       sum(quantity::DECIMAL(20, 2) * lowest) AS best_cost, actual_cost - best_cost AS saving
FROM stg_tpch_lineitems
JOIN (SELECT *, min(cost) OVER (PARTITION BY part_key) AS lowest FROM pair_costs)
    USING (part_key, supplier_key)
WHERE quantity > 0
GROUP BY supplier_key
