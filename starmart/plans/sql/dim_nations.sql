SELECT n_nationkey AS nation_key, n_name AS nation_name, r_regionkey AS region_key,
       r_name AS region_name
FROM src_nation LEFT JOIN src_region ON r_regionkey = n_regionkey
