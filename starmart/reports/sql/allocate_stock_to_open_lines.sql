WITH demand AS (
    SELECT part_key, supplier_key, order_key, min(commit_date) AS due_date,
           sum(quantity) AS open_quantity
    FROM stg_tpch_lineitems
    WHERE line_status = 'O' AND quantity > 0
      AND order_key IS NOT NULL AND part_key IS NOT NULL AND supplier_key IS NOT NULL
    GROUP BY ALL),
supply AS (
    SELECT part_key, supplier_key, sum(available_quantity)::DECIMAL(38, 2) AS stock
    FROM stg_tpch_partsupps WHERE available_quantity > 0 GROUP BY ALL),
queued AS (
    SELECT demand.*, sum(open_quantity) OVER (
               PARTITION BY part_key, supplier_key ORDER BY due_date NULLS LAST, order_key
           ) - coalesce(stock, 0) AS lacking
    FROM demand LEFT JOIN supply USING (part_key, supplier_key))
SELECT * EXCLUDE (lacking), greatest(open_quantity - greatest(lacking, 0), 0) AS allocated_quantity,
       open_quantity - allocated_quantity AS short_quantity
FROM queued
