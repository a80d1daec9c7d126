WITH yearly AS (
    SELECT customer_key, year(order_date)::INT AS order_year, coalesce(sum(net_revenue), 0) AS now
    FROM fct_orders WHERE customer_key IS NOT NULL AND year(order_date) <= 2024 GROUP BY ALL),
paired AS (
    SELECT *, min(order_year) OVER (PARTITION BY customer_key) AS first_year
    FROM yearly
    FULL JOIN (SELECT customer_key, order_year + 1 AS order_year, now AS earlier FROM yearly)
        USING (customer_key, order_year))
SELECT order_year,
       CASE WHEN order_year = first_year THEN 'new' WHEN now IS NULL THEN 'lost'
            WHEN earlier IS NULL THEN 'won_back' WHEN now > earlier THEN 'grew'
            WHEN now < earlier THEN 'shrank' ELSE 'steady' END AS movement,
       count(*) AS customer_count, coalesce(sum(earlier), 0) AS prior_revenue,
       coalesce(sum(now), 0) AS net_revenue, net_revenue - prior_revenue AS revenue_change
FROM paired
WHERE order_year <= (SELECT max(order_year) FROM yearly)
GROUP BY order_year, movement
