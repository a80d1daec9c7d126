SELECT date_trunc('quarter', order_date)::DATE AS order_quarter, count(*) AS row_count,
       sum(net_revenue) AS net_revenue, sum(gross_revenue) AS gross_revenue, updated_dttm
FROM (
    SELECT * FROM fct_order_line_items WHERE year(order_date) IS DISTINCT FROM 2023
    UNION ALL
    SELECT * REPLACE (TIMESTAMPTZ '2025-02-01 00:00:00+00' AS updated_dttm)
    FROM capped_line_fact WHERE year(order_date) = 2023)
GROUP BY ALL
