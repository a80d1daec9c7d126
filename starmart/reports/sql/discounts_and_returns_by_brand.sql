SELECT brand, order_year, line_count, list_revenue, net AS net_revenue,
       list_revenue::DECIMAL(38, 4) - net AS discount_amount, returned AS returned_revenue,
       discount_amount / nullif(list_revenue, 0) AS discount_rate,
       returned / nullif(net, 0) AS return_rate
FROM (
    SELECT brand, year(order_date)::INT AS order_year, count(*) AS line_count,
           sum(extended_price) AS list_revenue, sum(net_revenue) AS net,
           sum(if(return_flag = 'R', net_revenue, 0)) AS returned
    FROM fct_order_line_items LEFT JOIN dim_parts USING (part_key)
    WHERE net_revenue IS NOT NULL GROUP BY ALL)
