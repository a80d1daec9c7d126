SELECT date_trunc('hour', changed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       count(*) AS change_count, count(*) FILTER (op = 'I') AS insert_count,
       count(*) FILTER (op = 'U') AS update_count, count(*) FILTER (op = 'D') AS delete_count,
       coalesce(sum(l_extendedprice::DECIMAL(20, 2) * (1 - l_discount)) FILTER (op != 'D'), 0)
           AS net_revenue
FROM (SELECT DISTINCT * FROM line_feed)
WHERE received_at <= changed_at + INTERVAL 24 HOUR
GROUP BY ALL
