SELECT feed, (received_at AT TIME ZONE 'UTC')::DATE AS received_date,
       count(DISTINCT change_id) AS change_count, count(*) - change_count AS redelivered_rows,
       count(DISTINCT change_id) FILTER (delay > 3600000000) AS late_changes,
       floor(max(delay) / 1000000)::BIGINT AS max_lag_seconds,
       max(max(changed_at)) OVER (PARTITION BY feed ORDER BY received_date) AS fresh_through
FROM (
    SELECT *, epoch_us(received_at) - epoch_us(changed_at) AS delay
    FROM (
        SELECT 'line_feed' AS feed, change_id, changed_at, received_at FROM line_feed
        UNION ALL SELECT 'customer_feed', change_id, changed_at, received_at FROM customer_feed))
GROUP BY feed, received_date
