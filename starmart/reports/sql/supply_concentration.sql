WITH held AS (
    SELECT ps_partkey AS part_key, ps_suppkey, sum(ps_availqty) AS stock,
           stock / sum(stock) OVER (PARTITION BY ps_partkey) AS share
    FROM src_partsupp WHERE ps_availqty > 0 AND ps_suppkey IS NOT NULL
    GROUP BY ps_partkey, ps_suppkey),
nations AS (
    SELECT part_key, count(DISTINCT s_nationkey) AS n
    FROM held JOIN src_supplier ON s_suppkey = ps_suppkey GROUP BY ALL)
SELECT part_key, count(stock) AS supplier_count, coalesce(n, 0) AS nation_count,
       coalesce(sum(stock), 0)::BIGINT AS total_stock,
       first(ps_suppkey ORDER BY stock DESC, ps_suppkey) AS top_supplier_key,
       sum(share * share) AS concentration,
       CASE WHEN supplier_count = 0 THEN 'no_stock' WHEN supplier_count = 1 THEN 'single_supplier'
            WHEN nation_count <= 1 THEN 'single_nation' ELSE 'spread' END AS risk
FROM (SELECT DISTINCT p_partkey AS part_key FROM src_part WHERE p_partkey IS NOT NULL)
LEFT JOIN held USING (part_key)
LEFT JOIN nations USING (part_key)
GROUP BY part_key, n
