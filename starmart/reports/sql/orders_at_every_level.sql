SELECT geo_level, time_level, if(geo_level = 'all', NULL, region_name) AS region_name,
       if(geo_level = 'nation', nation_name, NULL) AS nation_name,
       CASE time_level WHEN 'quarter' THEN order_quarter
                       WHEN 'year' THEN make_date(order_year, 1, 1) END AS period_start,
       order_key, customer_key, net_revenue
FROM customer_orders,
     unnest(['nation', 'region', 'all']) AS places (geo_level),
     unnest(['quarter', 'year', 'all']) AS periods (time_level)
