WITH totals AS (
    SELECT l_orderkey, sum(net) AS net, sum(net * (1 + tax)) AS gross
    FROM (
        SELECT l_orderkey, l_extendedprice::DECIMAL(20, 2) * (1 - l_discount) AS net, l_tax AS tax
        FROM read_source)
    GROUP BY ALL)
SELECT *,
       (((abs(net_revenue) * 2000000)::HUGEINT + order_count) // nullif(2 * order_count, 0)
        * sign(net_revenue) * 0.000001)::DECIMAL(38, 6) AS avg_order_value
FROM (
    SELECT n_name AS nation_name, r_name AS region_name,
           date_trunc('quarter', o_orderdate)::DATE AS order_quarter, count(*) AS order_count,
           count(DISTINCT o_custkey) AS customer_count,
           sum(net) AS net_revenue, sum(gross) AS gross_revenue
    FROM orders
    LEFT JOIN totals ON l_orderkey = o_orderkey
    LEFT JOIN customer ON c_custkey = o_custkey
    LEFT JOIN nation ON n_nationkey = c_nationkey
    LEFT JOIN region ON r_regionkey = n_regionkey
    GROUP BY ALL)
