SELECT *, EXISTS (
    SELECT * FROM src_orders JOIN line_feed ON l_orderkey = o_orderkey
    WHERE date_trunc('quarter', o_orderdate)::DATE IS NOT DISTINCT FROM order_quarter) AS restated
FROM corrected_sales_report
