SELECT *, count(*) AS child_rows
FROM (
    SELECT 'n_regionkey', n_regionkey
    FROM src_nation ANTI JOIN src_region ON r_regionkey = n_regionkey
    UNION ALL SELECT 'c_nationkey', c_nationkey
    FROM src_customer ANTI JOIN src_nation ON n_nationkey = c_nationkey
    UNION ALL SELECT 's_nationkey', s_nationkey
    FROM src_supplier ANTI JOIN src_nation ON n_nationkey = s_nationkey
    UNION ALL SELECT 'o_custkey', o_custkey
    FROM src_orders ANTI JOIN src_customer ON c_custkey = o_custkey
    UNION ALL SELECT 'l_orderkey', l_orderkey
    FROM src_lineitem ANTI JOIN src_orders ON o_orderkey = l_orderkey
    UNION ALL SELECT 'l_partkey', l_partkey
    FROM src_lineitem ANTI JOIN src_part ON p_partkey = l_partkey
    UNION ALL SELECT 'l_suppkey', l_suppkey
    FROM src_lineitem ANTI JOIN src_supplier ON s_suppkey = l_suppkey
    UNION ALL SELECT 'ps_partkey', ps_partkey
    FROM src_partsupp ANTI JOIN src_part ON p_partkey = ps_partkey
    UNION ALL SELECT 'ps_suppkey', ps_suppkey
    FROM src_partsupp ANTI JOIN src_supplier ON s_suppkey = ps_suppkey
) AS orphans (child_column, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
