WITH members AS (SELECT *, count(*) OVER (PARTITION BY part) AS n FROM baskets)
SELECT *, pair_orders / orders_a AS confidence_a_to_b, pair_orders / orders_b AS confidence_b_to_a,
       pair_orders * (SELECT count(DISTINCT basket) FROM baskets) / (orders_a * orders_b) AS lift
FROM (
    SELECT a.part AS part_a, b.part AS part_b, count(*) AS pair_orders, a.n AS orders_a,
           b.n AS orders_b
    FROM members AS a JOIN members AS b ON a.basket = b.basket AND a.part < b.part
    GROUP BY ALL HAVING count(*) >= 3)
