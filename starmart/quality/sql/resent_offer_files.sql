SELECT file_name, received_at, len(content) AS record_count,
       first(file_name) OVER (PARTITION BY content ORDER BY received_at, file_name) AS original_file
FROM (
    SELECT file_name, received_at, list_sort(list(raw_line)) AS content
    FROM offer_files GROUP BY ALL)
QUALIFY file_name != original_file
