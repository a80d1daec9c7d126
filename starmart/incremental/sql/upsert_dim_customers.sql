WITH winners AS (
    SELECT * FROM customer_feed
    WHERE changed_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT *, 'kept' AS row_action FROM dim_customers ANTI JOIN winners ON c_custkey = customer_key
UNION ALL
SELECT c_custkey, c_name, c_address, c_phone, c_acctbal, c_mktsegment, nation_name, region_name,
       if(c_custkey IN (SELECT customer_key FROM dim_customers), 'updated', 'inserted')
FROM winners LEFT JOIN dim_nations ON nation_key = c_nationkey
WHERE op != 'D'
