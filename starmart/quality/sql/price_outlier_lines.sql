WITH priced AS (
    SELECT order_key, line_number, part_key,
           (((extended_price * 100)::HUGEINT * 200 + (quantity * 100)::HUGEINT)
            // (quantity * 200)::HUGEINT * 0.01)::DECIMAL(18, 2) AS unit_price
    FROM stg_tpch_lineitems
    WHERE part_key IS NOT NULL AND quantity > 0 AND extended_price > 0)
SELECT *
FROM priced
JOIN (
    SELECT part_key, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY part_key
) USING (part_key)
WHERE unit_price > 3 * median_price OR 3 * unit_price < median_price
