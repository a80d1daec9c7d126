SELECT layer, model, row_count, coalesce(net, 0) AS net_revenue,
       coalesce(gross, 0) AS gross_revenue,
       net_revenue - lag(net_revenue) OVER (ORDER BY layer) AS net_change
FROM (
    SELECT 1, 'int_lineitem_revenue', count(*), sum(net_revenue), sum(gross_revenue)
    FROM int_lineitem_revenue
    UNION ALL SELECT 2, 'fct_order_line_items', count(*), sum(net_revenue), sum(gross_revenue)
    FROM fct_order_line_items
    UNION ALL SELECT 3, 'fct_orders', count(*), sum(net_revenue), sum(gross_revenue)
    FROM fct_orders
    UNION ALL SELECT 4, 'mart_sales_by_nation_quarter', count(*), sum(net_revenue),
        sum(gross_revenue)
    FROM mart_sales_by_nation_quarter
) AS layers (layer, model, row_count, net, gross)
