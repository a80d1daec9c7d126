WITH logged AS (
    SELECT * FROM customer_feed
    WHERE changed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY changed_at DESC, change_id DESC) = 1
),
compared AS (
    SELECT *, concat_ws(',',
        if(customer_name IS DISTINCT FROM c_name, 'customer_name', NULL),
        if(customer_address IS DISTINCT FROM c_address, 'customer_address', NULL),
        if(nation_key IS DISTINCT FROM c_nationkey, 'nation_key', NULL),
        if(customer_phone IS DISTINCT FROM c_phone, 'customer_phone', NULL),
        if(account_balance IS DISTINCT FROM c_acctbal, 'account_balance', NULL),
        if(market_segment IS DISTINCT FROM c_mktsegment, 'market_segment', NULL),
        if(customer_comment IS DISTINCT FROM c_comment, 'customer_comment', NULL)) AS unequal
    FROM stg_tpch_customers FULL JOIN logged ON c_custkey = customer_key
    WHERE customer_key IS NOT NULL OR op != 'D')
SELECT coalesce(compared.customer_key, c_custkey) AS customer_key,
       CASE WHEN compared.customer_key IS NULL THEN 'not_in_extract'
            WHEN op IS NULL THEN 'not_in_log'
            WHEN op = 'D' THEN 'closed_in_log'
            WHEN unequal != '' THEN 'differs' END AS finding,
       if(finding = 'differs', unequal, NULL) AS differing_columns
FROM compared
WHERE finding IS NOT NULL
