SELECT * FROM src_partsupp AS staged (
    part_key, supplier_key, available_quantity, supply_cost, partsupp_comment)
