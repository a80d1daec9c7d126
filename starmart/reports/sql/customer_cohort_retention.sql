WITH dated AS (
    SELECT *, date_trunc('quarter', order_date)::DATE AS order_quarter,
           min(order_quarter) OVER (PARTITION BY customer_key) AS cohort_quarter
    FROM fct_orders WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
sizes AS (SELECT cohort_quarter, count(DISTINCT customer_key) AS cohort_size
    FROM dated GROUP BY ALL)
SELECT *, sum(net_revenue) OVER (PARTITION BY cohort_quarter ORDER BY quarters_since)
           AS cumulative_revenue
FROM (
    SELECT cohort_quarter, date_diff('quarter', cohort_quarter, order_quarter)::INT
           AS quarters_since,
           cohort_size, count(DISTINCT customer_key) AS active_customers,
           active_customers / cohort_size AS retention, coalesce(sum(net_revenue), 0) AS net_revenue
    FROM dated JOIN sizes USING (cohort_quarter)
    GROUP BY cohort_quarter, quarters_since, cohort_size)
