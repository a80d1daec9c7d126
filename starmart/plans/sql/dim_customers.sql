SELECT account.* EXCLUDE (nation_key, customer_comment), nation_name, region_name
FROM stg_tpch_customers AS account LEFT JOIN dim_nations USING (nation_key)
