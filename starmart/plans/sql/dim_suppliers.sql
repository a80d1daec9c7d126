SELECT account.* EXCLUDE (nation_key, supplier_comment), nation_name, region_name
FROM stg_tpch_suppliers AS account LEFT JOIN dim_nations USING (nation_key)
