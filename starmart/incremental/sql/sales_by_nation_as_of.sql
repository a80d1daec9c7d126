SELECT n_name AS nation_name, date_trunc('quarter', order_date)::DATE AS order_quarter,
       count(DISTINCT order_key) AS order_count, count(DISTINCT customer_key) AS customer_count,
       sum(net_revenue) AS net_revenue
FROM (
    SELECT *, (
        SELECT if(op = 'D', NULL, c_nationkey) FROM customer_feed
        WHERE c_custkey = customer_key AND (changed_at AT TIME ZONE 'UTC')::DATE <= order_date
        ORDER BY changed_at DESC, change_id DESC LIMIT 1) AS nation_then
    FROM fct_orders)
LEFT JOIN src_nation ON n_nationkey = nation_then
GROUP BY ALL
