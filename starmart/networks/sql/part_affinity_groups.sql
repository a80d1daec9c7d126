WITH RECURSIVE links AS (
    SELECT unnest([part_a, part_b]) AS here, unnest([part_b, part_a]) AS there
    FROM parts_bought_together WHERE pair_orders * 20 >= orders_a + orders_b - pair_orders),
reached (part_key, origin) AS (
    SELECT DISTINCT part, part FROM baskets
    UNION SELECT there, origin FROM reached JOIN links ON here = part_key WHERE origin < there)
SELECT *, count(*) OVER (PARTITION BY group_key) AS group_size,
       (SELECT count(*) FROM links WHERE here = part_key) AS link_count
FROM (SELECT part_key, min(origin) AS group_key FROM reached GROUP BY ALL)
