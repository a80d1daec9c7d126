WITH builds (model, is_base, content, net_revenue) AS (
    SELECT 'fct_order_line_items', true, to_json(t), net_revenue FROM fct_order_line_items AS t
    UNION ALL SELECT 'fct_order_line_items', false, to_json(t), net_revenue
        FROM capped_line_fact AS t
    UNION ALL SELECT 'fct_orders', true, to_json(t), net_revenue FROM fct_orders AS t
    UNION ALL SELECT 'fct_orders', false, to_json(t), net_revenue FROM capped_order_fact AS t
    UNION ALL SELECT 'mart_sales_by_nation_quarter', true, to_json(t), net_revenue
    FROM mart_sales_by_nation_quarter AS t
    UNION ALL SELECT 'mart_sales_by_nation_quarter', false, to_json(t), net_revenue
    FROM capped_sales_report AS t),
counted AS (
    SELECT model, count(*) FILTER (is_base) AS b, count(*) FILTER (NOT is_base) AS c,
           sum(if(is_base, -net_revenue, net_revenue)) AS change
    FROM builds GROUP BY model, content)
SELECT model, coalesce(sum(b), 0)::BIGINT AS base_rows,
       coalesce(sum(c), 0)::BIGINT AS candidate_rows,
       sum(greatest(b - c, 0))::BIGINT AS only_in_base,
       sum(greatest(c - b, 0))::BIGINT AS only_in_candidate,
       coalesce(sum(change), 0) AS net_revenue_change
FROM unnest(['fct_order_line_items', 'fct_orders', 'mart_sales_by_nation_quarter']) AS t (model)
LEFT JOIN counted USING (model)
GROUP BY model
