SELECT order_key, order_status, shipped_lines, open_lines, implied_status
FROM stg_tpch_orders
JOIN (
    SELECT order_key, count(*) FILTER (line_status = 'F') AS shipped_lines,
           count(*) FILTER (line_status = 'O') AS open_lines,
           if(min(line_status) = max(line_status), min(line_status), 'P') AS implied_status
    FROM stg_tpch_lineitems WHERE line_status IN ('F', 'O') GROUP BY ALL
) USING (order_key)
WHERE order_status IS DISTINCT FROM implied_status
