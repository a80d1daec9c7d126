WITH recent AS (
    SELECT * FROM fct_order_line_items
    WHERE year(order_date) = 2024 AND quantity > 0 AND part_key IS NOT NULL),
every_day AS (
    SELECT part_key, sum(quantity) AS units
    FROM (
        SELECT part_key, order_date, quantity FROM recent
        UNION ALL
        SELECT part_key, day, 0
        FROM reporting_days, (SELECT DISTINCT part_key FROM recent) WHERE year(day) = 2024)
    GROUP BY part_key, order_date),
demand AS (
    SELECT part_key, avg(units) AS daily_demand, var_pop(units) AS v FROM every_day GROUP BY ALL),
waits AS (
    SELECT part_key, avg(ship_date - order_date) AS lead_days, var_pop(ship_date - order_date) AS v
    FROM recent WHERE ship_date >= order_date GROUP BY ALL)
-- The factor is the 95th percentile of the standard normal distribution.
SELECT part_key, daily_demand, lead_days,
       1.6448536269514722 * sqrt(lead_days * demand.v + daily_demand ** 2 * waits.v)
           AS safety_stock,
       daily_demand * lead_days + safety_stock AS reorder_point,
       coalesce(offered, 0)::BIGINT AS stock, stock < reorder_point AS needs_stock
FROM demand
LEFT JOIN waits USING (part_key)
LEFT JOIN (
    SELECT ps_partkey, sum(ps_availqty) AS offered
    FROM src_partsupp WHERE ps_availqty > 0 GROUP BY ALL
) ON ps_partkey = part_key
