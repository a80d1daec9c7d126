WITH gathered (model, column_name, is_key, keys) AS (
    SELECT 'stg_tpch_regions', 'region_key', true, list(region_key)
    FROM stg_tpch_regions
    UNION ALL SELECT 'stg_tpch_nations', 'nation_key', true, list(nation_key)
    FROM stg_tpch_nations
    UNION ALL SELECT 'stg_tpch_customers', 'customer_key', true, list(customer_key)
    FROM stg_tpch_customers
    UNION ALL SELECT 'stg_tpch_suppliers', 'supplier_key', true, list(supplier_key)
    FROM stg_tpch_suppliers
    UNION ALL SELECT 'stg_tpch_parts', 'part_key', true, list(part_key)
    FROM stg_tpch_parts
    UNION ALL SELECT 'stg_tpch_orders', 'order_key', true, list(order_key)
    FROM stg_tpch_orders
    UNION ALL SELECT 'dim_nations', 'nation_key', true, list(nation_key)
    FROM dim_nations
    UNION ALL SELECT 'dim_customers', 'customer_key', true, list(customer_key)
    FROM dim_customers
    UNION ALL SELECT 'dim_suppliers', 'supplier_key', true, list(supplier_key)
    FROM dim_suppliers
    UNION ALL SELECT 'dim_parts', 'part_key', true, list(part_key)
    FROM dim_parts
    UNION ALL SELECT 'fct_orders', 'order_key', true, list(order_key)
    FROM fct_orders
    UNION ALL SELECT 'stg_tpch_lineitems', 'order_key', false, list(order_key)
    FROM stg_tpch_lineitems
    UNION ALL SELECT 'int_lineitem_revenue', 'order_key', false, list(order_key)
    FROM int_lineitem_revenue
    UNION ALL SELECT 'int_lineitem_revenue', 'line_number', false, list(line_number)
    FROM int_lineitem_revenue
    UNION ALL SELECT 'int_order_line_items_joined', 'order_key', false, list(order_key)
    FROM int_order_line_items_joined
    UNION ALL SELECT 'int_order_line_items_joined', 'line_number', false, list(line_number)
    FROM int_order_line_items_joined
    UNION ALL SELECT 'fct_order_line_items', 'order_key', false, list(order_key)
    FROM fct_order_line_items
    UNION ALL SELECT 'fct_order_line_items', 'line_number', false, list(line_number)
    FROM fct_order_line_items
    UNION ALL SELECT 'int_partsupp_enriched', 'part_key', false, list(part_key)
    FROM int_partsupp_enriched
    UNION ALL SELECT 'int_partsupp_enriched', 'supplier_key', false, list(supplier_key)
    FROM int_partsupp_enriched),
checked AS (
    SELECT *, coalesce(len(keys) - list_count(keys), 0) AS n_nulls,
           coalesce(len([n FOR n IN map_values(list_histogram(keys)) IF n > 1]), 0) AS repeats
    FROM gathered)
SELECT model, column_name, 'not_null' AS check_name, n_nulls AS failures, n_nulls = 0 AS passed
FROM checked
UNION ALL
SELECT model, column_name, 'unique', repeats, repeats = 0 FROM checked WHERE is_key
