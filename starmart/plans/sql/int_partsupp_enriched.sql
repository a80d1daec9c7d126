SELECT offer.* EXCLUDE (partsupp_comment), p_name AS part_name, p_brand AS brand,
       p_type AS part_type, supplier_name, nation_name, region_name
FROM stg_tpch_partsupps AS offer
LEFT JOIN src_part ON p_partkey = part_key
LEFT JOIN dim_suppliers USING (supplier_key)
