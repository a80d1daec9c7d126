SELECT * FROM src_part AS staged (
    part_key, part_name, manufacturer, brand, part_type, part_size, container, retail_price,
    part_comment)
