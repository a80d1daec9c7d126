SELECT order_priority, date_trunc('quarter', order_date)::DATE AS order_quarter,
       count(*) AS order_count, count(*) FILTER (complete OR late) AS due_orders,
       count(*) FILTER (complete) AS complete_orders,
       avg((NOT late)::INT) FILTER (complete OR late) AS on_time_rate,
       avg((NOT late AND NOT returned)::INT) FILTER (complete OR late) AS perfect_rate,
       avg(last_arrival - order_date) FILTER (complete) AS avg_days_to_complete
FROM stg_tpch_orders
JOIN (
    SELECT order_key, max(arrival) AS last_arrival, last_arrival <= DATE '2024-12-31' AS complete,
           bool_or((arrival > commit_date) IS TRUE) AS late,
           bool_or((return_flag = 'R') IS TRUE) AS returned
    -- A line that is still out can at best arrive on the day after the report.
    FROM (SELECT *, least(receipt_date, DATE '2025-01-01') AS arrival FROM stg_tpch_lineitems)
    GROUP BY order_key
) USING (order_key)
GROUP BY ALL
