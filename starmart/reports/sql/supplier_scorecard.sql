SELECT supplier_key, supplier_name, nation_name, coalesce(n, 0) AS line_count,
       coalesce(buyers, 0) AS customer_count, net_revenue, on_time_rate, avg_lead_days, return_rate
FROM dim_suppliers
LEFT JOIN (
    SELECT l_suppkey, count(*) AS n, count(DISTINCT o_custkey) AS buyers,
           sum(l_extendedprice::DECIMAL(20, 2) * (1 - l_discount)) AS net_revenue,
           avg((l_receiptdate <= l_commitdate)::INT) AS on_time_rate,
           avg(l_shipdate - o_orderdate) AS avg_lead_days,
           count(*) FILTER (l_returnflag = 'R') / count(*) AS return_rate
    FROM src_lineitem LEFT JOIN src_orders ON o_orderkey = l_orderkey GROUP BY ALL
) ON l_suppkey = supplier_key
