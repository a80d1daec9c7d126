WITH worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND size > 0),
windows AS (
    SELECT id, is_item, size, unnest(starts) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN starts]) AS content
    FROM (SELECT *, range(1, len(words) - size + 2) AS starts FROM worded, sizes)
    WHERE NOT is_item OR size = least(len(words), 10)),
hits AS (
    SELECT d.id, len(list_distinct(flatten(list(range(d.start, d.start + d.size))))) AS n,
           list_sort(list(DISTINCT i.id::VARCHAR)) AS items
    FROM windows AS d JOIN windows AS i USING (content)
    WHERE i.is_item AND NOT d.is_item GROUP BY ALL)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
