-- Decimals would be divided as doubles, so the average is rounded in whole millionths.
SELECT * EXCLUDE (n) REPLACE (
       (((abs(avg_supply_cost) * 2000000)::HUGEINT + n) // nullif(2 * n, 0)
        * sign(avg_supply_cost) * 0.000001)::DECIMAL(16, 6) AS avg_supply_cost)
FROM (
    SELECT part_key, part_name, brand, part_type, nation_name, region_name, count(supply_cost) AS n,
           count(DISTINCT supplier_key) AS supplier_count,
           sum(available_quantity)::BIGINT AS total_available_quantity,
           min(supply_cost) AS min_supply_cost, sum(supply_cost) AS avg_supply_cost,
           max(supply_cost) AS max_supply_cost
    FROM int_partsupp_enriched GROUP BY ALL)
