WITH yearly AS (
    SELECT part_key, year(order_date)::INT AS order_year, sum(quantity) AS q, sum(net_revenue) AS r
    FROM fct_order_line_items
    WHERE part_key IS NOT NULL AND order_date IS NOT NULL AND net_revenue IS NOT NULL
        AND quantity > 0
    GROUP BY ALL),
paired AS (
    SELECT part_key, order_year, coalesce(q, 0) AS q, coalesce(r, 0) AS r, coalesce(q0, 0) AS q0,
           coalesce(r0, 0) AS r0,
           sign(r0) * (((abs(r0) * 20000)::HUGEINT + (q0 * 100)::HUGEINT) // (q0 * 200)::HUGEINT)
               AS cents
    FROM yearly
    FULL JOIN (SELECT part_key, order_year + 1 AS order_year, q AS q0, r AS r0 FROM yearly)
        USING (part_key, order_year))
SELECT part_key, order_year,
       CASE WHEN q0 = 0 THEN 'new' WHEN q = 0 THEN 'lost' ELSE 'continuing' END AS movement,
       r0 AS prior_revenue, r AS net_revenue,
       if(movement = 'continuing', (q - q0) * (cents * 0.01), r - r0) AS volume_effect,
       r - r0 - volume_effect AS price_effect
FROM paired
WHERE order_year > (SELECT min(order_year) FROM yearly)
  AND order_year <= (SELECT max(order_year) FROM yearly)
