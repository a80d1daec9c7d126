WITH winners AS (
    SELECT part_key, supplier_key, available_quantity, supply_cost
    FROM load_offer_files JOIN offer_files USING (record_id)
    WHERE status = 'loaded'
    QUALIFY row_number() OVER (
        PARTITION BY part_key, supplier_key ORDER BY received_at DESC, record_id DESC) = 1),
merged AS (
    SELECT * EXCLUDE (partsupp_comment)
    FROM stg_tpch_partsupps ANTI JOIN winners USING (part_key, supplier_key)
    UNION ALL SELECT * FROM winners)
SELECT * EXCLUDE (n) REPLACE (
       (((abs(avg_supply_cost) * 2000000)::HUGEINT + n) // nullif(2 * n, 0)
        * sign(avg_supply_cost) * 0.000001)::DECIMAL(16, 6) AS avg_supply_cost)
FROM (
    SELECT part_key, part_name, brand, part_type, nation_name, region_name, count(supply_cost) AS n,
           count(DISTINCT supplier_key) AS supplier_count,
           sum(available_quantity)::BIGINT AS total_available_quantity,
           min(supply_cost) AS min_supply_cost, sum(supply_cost) AS avg_supply_cost,
           max(supply_cost) AS max_supply_cost
    FROM merged LEFT JOIN dim_parts USING (part_key) LEFT JOIN dim_suppliers USING (supplier_key)
    GROUP BY ALL)
