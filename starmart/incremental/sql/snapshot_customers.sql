WITH moments AS (
    SELECT c_custkey, changed_at, op = 'D' AS closes, c_nationkey, c_mktsegment FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY c_custkey, changed_at ORDER BY change_id DESC) = 1),
turns AS (
    SELECT * FROM moments
    WINDOW history AS (PARTITION BY c_custkey ORDER BY changed_at)
    QUALIFY closes OR lag(closes, 1, true) OVER history
        OR c_nationkey IS DISTINCT FROM lag(c_nationkey) OVER history
        OR c_mktsegment IS DISTINCT FROM lag(c_mktsegment) OVER history)
SELECT c_custkey AS customer_key, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY c_custkey ORDER BY changed_at) AS valid_to,
       c_nationkey AS nation_key, c_mktsegment AS market_segment, valid_to IS NULL AS is_current
FROM turns
QUALIFY NOT closes
