SELECT * FROM src_nation AS staged (nation_key, nation_name, region_key, nation_comment)
