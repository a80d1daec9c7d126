WITH report AS (SELECT * FROM mart_sales_by_nation_quarter WHERE order_quarter IS NOT NULL),
quarters AS (
    SELECT unnest(generate_series(min(order_quarter), max(order_quarter), INTERVAL 3 MONTH))::DATE
    FROM report),
series AS (
    SELECT nation_name, region_name, order_quarter, sum(net_revenue) AS net_revenue
    FROM (
        SELECT nation_name, region_name, order_quarter, net_revenue FROM report
        UNION ALL SELECT DISTINCT nation_name, region_name, quarters.*, 0 FROM report, quarters)
    GROUP BY ALL)
SELECT *, sum(net_revenue) OVER (
           PARTITION BY nation_name, region_name, year(order_quarter) ORDER BY order_quarter
       ) AS ytd_revenue,
       (net_revenue - lag(net_revenue, 1) OVER history)
           / nullif(abs(lag(net_revenue, 1) OVER history), 0) AS quarter_growth,
       (net_revenue - lag(net_revenue, 4) OVER history)
           / nullif(abs(lag(net_revenue, 4) OVER history), 0) AS year_growth
FROM series
WINDOW history AS (PARTITION BY nation_name, region_name ORDER BY order_quarter)
