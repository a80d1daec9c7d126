SELECT * FROM src_orders AS staged (
    order_key, customer_key, order_status, total_price, order_date, order_priority, clerk_name,
    ship_priority, order_comment)
