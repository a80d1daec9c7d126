WITH RECURSIVE catalogs AS (
    SELECT ps_suppkey AS supplier, list(DISTINCT ps_partkey) AS parts FROM src_partsupp
    WHERE ps_availqty > 0 AND ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL GROUP BY ALL),
picks (pick_number, supplier_key, new_parts, covered) AS (
    SELECT 0, NULL::BIGINT, 0::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT * FROM (
        SELECT pick_number + 1, supplier,
               len(list_distinct(covered || parts)) - len(covered) AS gain,
               list_distinct(covered || parts)
        FROM picks, catalogs WHERE pick_number < 10 AND gain > 0
        ORDER BY gain DESC, supplier LIMIT 1))
SELECT pick_number, supplier_key, new_parts, len(covered) AS covered_parts,
       len(covered) / (SELECT len(list_distinct(flatten(list(parts))))
           FROM catalogs) AS covered_share
FROM picks WHERE pick_number > 0
