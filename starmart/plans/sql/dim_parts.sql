SELECT * EXCLUDE (part_comment) FROM stg_tpch_parts
