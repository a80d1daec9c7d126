WITH rated AS (
    SELECT record_id, string_split(raw_line, '|') AS fields,
           CASE WHEN coalesce(replace(raw_line, ' ', ''), '') = '' THEN 'blank'
                WHEN starts_with(raw_line, 'ps_partkey|') THEN 'header'
                WHEN len(fields) != 5 THEN 'bad_shape'
                WHEN regexp_full_match(trim(fields[1], ' '), '\d{1,18}')
                     AND regexp_full_match(trim(fields[2], ' '), '\d{1,18}')
                     AND regexp_full_match(trim(fields[3], ' '), '\d{1,9}')
                     AND regexp_full_match(trim(fields[4], ' '), '\d{1,10}(\.\d\d?)?') THEN 'loaded'
                ELSE 'bad_value' END AS status
    FROM offer_files)
SELECT record_id, status, kept[1]::BIGINT AS part_key, kept[2]::BIGINT AS supplier_key,
       kept[3]::BIGINT AS available_quantity, kept[4]::DECIMAL(12, 2) AS supply_cost,
       nullif(kept[5], '') AS partsupp_comment
FROM (SELECT *, if(status = 'loaded', fields, NULL) AS kept FROM rated)
