SELECT *, count(*) AS n_records
FROM (
    SELECT 'c_mktsegment', c_mktsegment FROM src_customer
    WHERE c_mktsegment NOT IN ('CONSTRUCTION', 'INDUSTRY', 'INTERIORS', 'RETAIL', 'VEHICLES')
    UNION ALL SELECT 'o_orderstatus', o_orderstatus FROM src_orders
    WHERE o_orderstatus NOT IN ('F', 'O', 'P')
    UNION ALL SELECT 'o_orderpriority', o_orderpriority FROM src_orders
    WHERE o_orderpriority NOT IN ('1-RUSH', '2-FAST', '3-NORMAL', '4-FLEXIBLE', '5-NO HURRY')
    UNION ALL SELECT 'l_returnflag', l_returnflag FROM src_lineitem
    WHERE l_returnflag NOT IN ('A', 'N', 'R')
    UNION ALL SELECT 'l_linestatus', l_linestatus FROM src_lineitem
    WHERE l_linestatus NOT IN ('F', 'O')
    UNION ALL SELECT 'l_shipmode', l_shipmode FROM src_lineitem
    WHERE l_shipmode NOT IN ('AIR CARGO', 'BARGE', 'EXPRESS', 'PARCEL', 'ROAD', 'SEA', 'TRAIN')
) AS strays (column_name, bad_value)
GROUP BY ALL
