SELECT * FROM int_order_line_items_joined
