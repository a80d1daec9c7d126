SELECT * FROM src_lineitem AS staged (
    order_key, part_key, supplier_key, line_number, quantity, extended_price, discount_pct, tax_pct,
    return_flag, line_status, ship_date, commit_date, receipt_date, ship_instruction, ship_mode,
    line_comment)
