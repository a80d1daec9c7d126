SELECT *, costed_revenue - total_cost AS margin, margin / nullif(costed_revenue, 0) AS margin_rate
FROM (
    SELECT nation_name, date_trunc('quarter', order_date)::DATE AS order_quarter,
           sum(if(cost IS NULL, 0, net_revenue)) AS costed_revenue,
           sum(if(cost IS NULL, net_revenue, 0)) AS uncosted_revenue,
           coalesce(sum(quantity::DECIMAL(20, 2) * cost), 0) AS total_cost
    FROM fct_order_line_items
    LEFT JOIN pair_costs USING (part_key, supplier_key)
    LEFT JOIN dim_suppliers USING (supplier_key)
    WHERE net_revenue IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL)
