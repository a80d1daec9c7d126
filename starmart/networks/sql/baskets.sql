SELECT DISTINCT l_orderkey AS basket, l_partkey AS part
FROM src_lineitem WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL
