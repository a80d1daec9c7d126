SELECT * FROM src_customer AS staged (
    customer_key, customer_name, customer_address, nation_key, customer_phone, account_balance,
    market_segment, customer_comment)
