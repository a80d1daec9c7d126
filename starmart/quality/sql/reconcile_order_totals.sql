SELECT order_key, customer_key, total_price, gross_revenue,
       total_price - gross_revenue AS difference,
       CASE WHEN line_item_count IS NULL THEN 'no_lines'
            WHEN difference IS NULL THEN 'no_amount'
            WHEN difference > 0.01 THEN 'over_billed'
            WHEN difference < -0.01 THEN 'under_billed' END AS finding
FROM fct_orders
WHERE finding IS NOT NULL
