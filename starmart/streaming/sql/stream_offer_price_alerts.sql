SELECT *, (supply_cost - previous_cost) / previous_cost AS change_rate
FROM (
    SELECT record_id, received_at, part_key, supplier_key,
           coalesce(lag(supply_cost) OVER (
               PARTITION BY part_key, supplier_key ORDER BY received_at, record_id),
                   cost) AS previous_cost,
           supply_cost
    FROM load_offer_files
    JOIN offer_files USING (record_id)
    LEFT JOIN pair_costs USING (part_key, supplier_key)
    WHERE supply_cost > 0)
WHERE abs(supply_cost - previous_cost) > 0.2 * previous_cost
