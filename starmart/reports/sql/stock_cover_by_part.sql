SELECT part_key, coalesce(offered, 0)::BIGINT AS stock, coalesce(waiting, 0) AS open_quantity,
       coalesce(shipped, 0) AS shipped_quantity, greatest(open_quantity - stock, 0) AS shortfall,
       greatest(stock - open_quantity, 0) * 366 / nullif(shipped_quantity, 0) AS days_of_cover,
       stock > 0 AND open_quantity = 0 AND shipped_quantity = 0 AS is_idle
FROM (
    SELECT ps_partkey AS part_key, sum(ps_availqty) FILTER (ps_availqty > 0) AS offered
    FROM src_partsupp GROUP BY ALL)
FULL JOIN (
    SELECT l_partkey AS part_key,
           sum(l_quantity) FILTER (l_quantity > 0 AND l_linestatus = 'O') AS waiting,
           sum(l_quantity) FILTER (l_quantity > 0 AND year(l_shipdate) = 2024) AS shipped
    FROM src_lineitem GROUP BY ALL
) USING (part_key)
WHERE part_key IS NOT NULL
