WITH cells AS (
    -- The left joins add one row that is not counted, so that an empty table keeps its columns.
    SELECT 'fct_order_line_items' AS model, *
    FROM (
        SELECT COLUMNS(t.*)::VARCHAR
        FROM range(1) LEFT JOIN (SELECT *, 1 AS present FROM fct_order_line_items) AS t ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE present)))
    UNION ALL BY NAME
    SELECT 'fct_orders' AS model, *
    FROM (
        SELECT COLUMNS(t.*)::VARCHAR
        FROM range(1) LEFT JOIN (SELECT *, 1 AS present FROM fct_orders) AS t ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE present))))
SELECT model, column_name, sum(n)::BIGINT AS row_count,
       sum(if(value IS NULL, n, 0))::BIGINT AS null_count, count(value) AS distinct_count,
       max(if(value IS NULL, 0, n)) AS top_value_rows
FROM (SELECT model, column_name, value, count(present) AS n FROM cells GROUP BY ALL)
GROUP BY ALL
