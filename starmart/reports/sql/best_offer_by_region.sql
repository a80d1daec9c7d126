WITH usable AS (
    SELECT * FROM int_partsupp_enriched
    WHERE part_key IS NOT NULL AND supplier_key IS NOT NULL AND region_name IS NOT NULL
      AND available_quantity > 0 AND supply_cost > 0),
best AS (
    SELECT part_key, region_name, supplier_key, supply_cost, available_quantity,
           count(DISTINCT supplier_key) OVER market AS supplier_count
    FROM usable
    WINDOW market AS (PARTITION BY part_key, region_name)
    QUALIFY row_number() OVER (market
        ORDER BY supply_cost, available_quantity DESC, supplier_key) = 1)
SELECT *,
       (SELECT min(supply_cost) FROM usable
        WHERE usable.part_key = best.part_key AND usable.region_name = best.region_name
          AND usable.supplier_key != best.supplier_key) AS runner_up_cost,
       (supply_cost - min(supply_cost) OVER (PARTITION BY part_key))::DECIMAL(12, 2) AS premium
FROM best
