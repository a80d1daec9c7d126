WITH RECURSIVE purchases AS (
    SELECT 'c' || customer_key AS buyer, 's' || supplier_key AS seller, count(*) AS weight
    FROM fct_order_line_items WHERE customer_key IS NOT NULL AND supplier_key IS NOT NULL
    GROUP BY ALL),
edges AS (
    SELECT here, there, weight / sum(weight) OVER (PARTITION BY here) AS share,
           count(DISTINCT here) OVER () AS n
    FROM (SELECT unnest([buyer, seller]) AS here, unnest([seller, buyer]) AS there, weight
          FROM purchases)),
scores (step, node, neighbors, score) AS (
    SELECT DISTINCT 0, here, 0::BIGINT, 1 / n FROM edges
    UNION ALL
    SELECT step + 1, there, count(*), 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN edges ON here = node WHERE step < 10 GROUP BY step, there, n)
SELECT node[2:]::BIGINT AS supplier_key, neighbors AS customer_count, score
FROM scores WHERE step = 10 AND node[1] = 's'
