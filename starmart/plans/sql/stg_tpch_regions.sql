SELECT * FROM src_region AS staged (region_key, region_name, region_comment)
