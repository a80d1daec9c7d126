WITH catalogs AS (
    SELECT ps_suppkey AS supplier, ps_partkey AS part, count(*) OVER (PARTITION BY ps_suppkey) AS n
    FROM src_partsupp WHERE ps_suppkey IS NOT NULL AND ps_partkey IS NOT NULL
    GROUP BY ps_suppkey, ps_partkey)
SELECT a.supplier AS supplier_a, b.supplier AS supplier_b, a.n AS parts_a, b.n AS parts_b,
       count(*) AS shared_parts, count(*) / (a.n + b.n - count(*)) AS similarity
FROM catalogs AS a JOIN catalogs AS b ON a.part = b.part AND a.supplier < b.supplier
GROUP BY a.supplier, b.supplier, a.n, b.n
HAVING similarity >= 0.5
