SELECT * FROM fct_orders WHERE net_revenue IS NULL
