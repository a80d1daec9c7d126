SELECT *, count(*) AS n_records
FROM (
    SELECT 'stg_tpch_regions', 'region_key', r_regionkey FROM src_region
    UNION ALL SELECT 'stg_tpch_nations', 'nation_key', n_nationkey FROM src_nation
    UNION ALL SELECT 'stg_tpch_customers', 'customer_key', c_custkey FROM src_customer
    UNION ALL SELECT 'stg_tpch_suppliers', 'supplier_key', s_suppkey FROM src_supplier
    UNION ALL SELECT 'stg_tpch_parts', 'part_key', p_partkey FROM src_part
    UNION ALL SELECT 'stg_tpch_orders', 'order_key', o_orderkey FROM src_orders
) AS keys (model, column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
