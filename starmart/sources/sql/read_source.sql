-- A double goes through its shortest decimal text.
SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber,
       try_cast(l_quantity::VARCHAR AS DECIMAL(12, 2)) AS l_quantity,
       try_cast(l_extendedprice::VARCHAR AS DECIMAL(12, 2)) AS l_extendedprice,
       try_cast(l_discount::VARCHAR AS DECIMAL(12, 2)) AS l_discount,
       try_cast(l_tax::VARCHAR AS DECIMAL(12, 2)) AS l_tax,
       l_returnflag, l_linestatus, l_shipdate::DATE AS l_shipdate,
       NULL::DATE AS l_commitdate, NULL::DATE AS l_receiptdate,
       NULL::VARCHAR AS l_shipinstruct, NULL::VARCHAR AS l_shipmode, NULL::VARCHAR AS l_comment
FROM lineitem
