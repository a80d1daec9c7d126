SELECT *, count(*) AS n_records
FROM (
    SELECT 'fct_order_line_items', order_key, line_number FROM fct_order_line_items
    UNION ALL SELECT 'int_partsupp_enriched', part_key, supplier_key FROM int_partsupp_enriched
) AS keys (model, key_1, key_2)
GROUP BY ALL HAVING count(*) > 1
