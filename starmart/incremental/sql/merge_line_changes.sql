SELECT * FROM fct_order_line_items
ANTI JOIN winning_line_changes ON l_orderkey = order_key AND l_linenumber = line_number
UNION ALL
SELECT l_orderkey, l_linenumber, o_custkey, l_partkey, l_suppkey, o_orderdate, o_orderstatus,
       o_orderpriority, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus,
       l_shipdate, net, gross,
       if(was_stored, TIMESTAMPTZ '2025-01-01 00:00:00+00', TIMESTAMPTZ '2025-02-01 00:00:00+00'),
       TIMESTAMPTZ '2025-02-01 00:00:00+00'
FROM winning_line_changes
LEFT JOIN (SELECT DISTINCT l_orderkey, l_linenumber, true AS was_stored FROM src_lineitem)
    USING (l_orderkey, l_linenumber)
LEFT JOIN src_orders ON o_orderkey = l_orderkey
WHERE op != 'D'
