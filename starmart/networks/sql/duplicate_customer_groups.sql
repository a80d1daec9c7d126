WITH RECURSIVE accounts AS (
    SELECT c_custkey AS key, regexp_replace(c_phone, '\D', '', 'g') AS phone,
           nullif(replace(lower(c_name), ' ', ''), '') AS name,
           nullif(replace(lower(c_address), ' ', ''), '') AS address
    FROM src_customer WHERE c_custkey IS NOT NULL),
ties (key, hub) AS (
    SELECT key, min(key) OVER (PARTITION BY phone) FROM accounts WHERE replace(phone, '0', '') != ''
    UNION
    SELECT key, min(key) OVER (PARTITION BY name, address) FROM accounts
    WHERE name IS NOT NULL AND address IS NOT NULL),
links AS (SELECT unnest([key, hub]) AS here, unnest([hub, key]) AS there FROM ties),
reached (customer_key, origin) AS (
    SELECT DISTINCT key, key FROM accounts
    UNION SELECT there, origin FROM reached JOIN links ON here = customer_key WHERE origin < there)
SELECT *, count(*) OVER (PARTITION BY group_key) AS group_size
FROM (SELECT customer_key, min(origin) AS group_key FROM reached GROUP BY ALL)
