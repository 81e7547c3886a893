WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), passages AS (
    SELECT is_item, id, width,
           unnest(range(len(words) - width + 1)) AS start,
           unnest(list_transform(range(len(words) - width + 1),
                                 lambda i: array_to_string(words[i + 1 : i + width], ' '))) AS passage
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hit_words AS (
    SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS place
    FROM passages d JOIN passages b USING (passage)
    WHERE b.is_item AND NOT d.is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hit_words
    GROUP BY id
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
