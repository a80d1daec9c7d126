-- Each model's size and failures, and whether any model upstream of it fails a check.
WITH RECURSIVE models (model, parents, n) AS (
    SELECT 'stg_tpch_regions', []::VARCHAR[], count(*) FROM src_region
    UNION ALL SELECT 'stg_tpch_nations', [], count(*) FROM src_nation
    UNION ALL SELECT 'stg_tpch_customers', [], count(*) FROM src_customer
    UNION ALL SELECT 'stg_tpch_suppliers', [], count(*) FROM src_supplier
    UNION ALL SELECT 'stg_tpch_parts', [], count(*) FROM src_part
    UNION ALL SELECT 'stg_tpch_partsupps', [], count(*) FROM src_partsupp
    UNION ALL SELECT 'stg_tpch_orders', [], count(*) FROM src_orders
    UNION ALL SELECT 'stg_tpch_lineitems', [], count(*) FROM src_lineitem
    UNION ALL SELECT 'int_lineitem_revenue', ['stg_tpch_lineitems'], count(*) FROM src_lineitem
    UNION ALL SELECT 'int_order_line_items_joined', ['int_lineitem_revenue', 'stg_tpch_orders'],
                     count(*) FROM int_order_line_items_joined
    UNION ALL SELECT 'int_partsupp_enriched',
                     ['stg_tpch_partsupps', 'stg_tpch_parts', 'stg_tpch_suppliers',
                      'stg_tpch_nations', 'stg_tpch_regions'],
                     count(*) FROM int_partsupp_enriched
    UNION ALL SELECT 'dim_nations', ['stg_tpch_nations', 'stg_tpch_regions'], count(*)
    FROM dim_nations
    UNION ALL SELECT 'dim_customers', ['stg_tpch_customers', 'dim_nations'], count(*)
    FROM dim_customers
    UNION ALL SELECT 'dim_suppliers', ['stg_tpch_suppliers', 'dim_nations'], count(*)
    FROM dim_suppliers
    UNION ALL SELECT 'dim_parts', ['stg_tpch_parts'], count(*) FROM dim_parts
    UNION ALL SELECT 'fct_order_line_items', ['int_order_line_items_joined'], count(*)
    FROM fct_order_line_items
    UNION ALL SELECT 'fct_orders', ['stg_tpch_orders', 'fct_order_line_items'], count(*)
    FROM fct_orders
    UNION ALL SELECT 'mart_sales_by_nation_quarter', ['fct_orders', 'dim_customers'], count(*)
    FROM mart_sales_by_nation_quarter
    UNION ALL SELECT 'mart_part_supply_by_nation', ['int_partsupp_enriched'], count(*)
    FROM mart_part_supply_by_nation),
edges AS (SELECT model, unnest(parents) AS parent FROM models),
checked AS (
    SELECT model, count(*) FILTER (NOT passed) AS failing, sum(failures)::BIGINT AS violations
    FROM quality_report GROUP BY ALL),
blocked (name) AS (
    SELECT edges.model FROM edges JOIN checked ON checked.model = parent WHERE failing > 0
    UNION SELECT model FROM edges JOIN blocked ON name = parent)
SELECT model, n, coalesce(failing, 0) AS failing, violations, name IS NOT NULL AS is_blocked
FROM models LEFT JOIN checked USING (model) LEFT JOIN blocked ON name = model
