-- Each order with every matching customer row, or once without one.
SELECT *, date_trunc('quarter', order_date)::DATE AS order_quarter,
       year(order_date)::INT AS order_year
FROM fct_orders LEFT JOIN dim_customers USING (customer_key)
