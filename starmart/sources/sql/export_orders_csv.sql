SELECT *, year(order_date)::INT AS order_year FROM stg_tpch_orders
