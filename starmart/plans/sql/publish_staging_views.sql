-- Each view gives a row of counts, one of least and one of greatest values, read by column name.
WITH summaries (view_name, row_count, counts, lows, highs) AS (
    SELECT 'stg_tpch_regions', (SELECT count(*) FROM stg_tpch_regions),
           to_json(counts), to_json(lows), to_json(highs)
    FROM (SELECT count(COLUMNS(*)) FROM stg_tpch_regions) AS counts,
         (SELECT min(COLUMNS(*))::VARCHAR FROM stg_tpch_regions) AS lows,
         (SELECT max(COLUMNS(*))::VARCHAR FROM stg_tpch_regions) AS highs
    UNION ALL
    SELECT 'stg_tpch_nations', (SELECT count(*) FROM stg_tpch_nations),
           to_json(counts), to_json(lows), to_json(highs)
    FROM (SELECT count(COLUMNS(*)) FROM stg_tpch_nations) AS counts,
         (SELECT min(COLUMNS(*))::VARCHAR FROM stg_tpch_nations) AS lows,
         (SELECT max(COLUMNS(*))::VARCHAR FROM stg_tpch_nations) AS highs
    UNION ALL
    SELECT 'stg_tpch_customers', (SELECT count(*) FROM stg_tpch_customers),
           to_json(counts), to_json(lows), to_json(highs)
    FROM (SELECT count(COLUMNS(*)) FROM stg_tpch_customers) AS counts,
         (SELECT min(COLUMNS(*))::VARCHAR FROM stg_tpch_customers) AS lows,
         (SELECT max(COLUMNS(*))::VARCHAR FROM stg_tpch_customers) AS highs
    UNION ALL
    SELECT 'stg_tpch_suppliers', (SELECT count(*) FROM stg_tpch_suppliers),
           to_json(counts), to_json(lows), to_json(highs)
    FROM (SELECT count(COLUMNS(*)) FROM stg_tpch_suppliers) AS counts,
         (SELECT min(COLUMNS(*))::VARCHAR FROM stg_tpch_suppliers) AS lows,
         (SELECT max(COLUMNS(*))::VARCHAR FROM stg_tpch_suppliers) AS highs
    UNION ALL
    SELECT 'stg_tpch_parts', (SELECT count(*) FROM stg_tpch_parts),
           to_json(counts), to_json(lows), to_json(highs)
    FROM (SELECT count(COLUMNS(*)) FROM stg_tpch_parts) AS counts,
         (SELECT min(COLUMNS(*))::VARCHAR FROM stg_tpch_parts) AS lows,
         (SELECT max(COLUMNS(*))::VARCHAR FROM stg_tpch_parts) AS highs
    UNION ALL
    SELECT 'stg_tpch_partsupps', (SELECT count(*) FROM stg_tpch_partsupps),
           to_json(counts), to_json(lows), to_json(highs)
    FROM (SELECT count(COLUMNS(*)) FROM stg_tpch_partsupps) AS counts,
         (SELECT min(COLUMNS(*))::VARCHAR FROM stg_tpch_partsupps) AS lows,
         (SELECT max(COLUMNS(*))::VARCHAR FROM stg_tpch_partsupps) AS highs
    UNION ALL
    SELECT 'stg_tpch_orders', (SELECT count(*) FROM stg_tpch_orders),
           to_json(counts), to_json(lows), to_json(highs)
    FROM (SELECT count(COLUMNS(*)) FROM stg_tpch_orders) AS counts,
         (SELECT min(COLUMNS(*))::VARCHAR FROM stg_tpch_orders) AS lows,
         (SELECT max(COLUMNS(*))::VARCHAR FROM stg_tpch_orders) AS highs
    UNION ALL
    SELECT 'stg_tpch_lineitems', (SELECT count(*) FROM stg_tpch_lineitems),
           to_json(counts), to_json(lows), to_json(highs)
    FROM (SELECT count(COLUMNS(*)) FROM stg_tpch_lineitems) AS counts,
         (SELECT min(COLUMNS(*))::VARCHAR FROM stg_tpch_lineitems) AS lows,
         (SELECT max(COLUMNS(*))::VARCHAR FROM stg_tpch_lineitems) AS highs)
SELECT view_name, column_name, position::INT AS column_index, row_count,
       row_count - (counts ->> column_name)::BIGINT AS null_count,
       lows ->> column_name AS min_value, highs ->> column_name AS max_value
FROM summaries, unnest(json_keys(counts)) WITH ORDINALITY AS named (column_name, position)
