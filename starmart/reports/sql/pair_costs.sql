SELECT part_key, supplier_key, min(supply_cost) AS cost
FROM stg_tpch_partsupps
WHERE supply_cost > 0 AND part_key IS NOT NULL AND supplier_key IS NOT NULL
GROUP BY ALL
