WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS n,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN generate_series(1, greatest(len(words) - 12, 1))])
        AS gram
    FROM texts WHERE is_item AND len(words) > 0
), tokens AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE NOT is_item
), places AS (
    SELECT doc_id, place, n, array_to_string(ahead[1:n], ' ') AS gram
    FROM (SELECT DISTINCT n FROM windows), (
        SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
            AS ahead
        FROM tokens)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + n)) AS place FROM places JOIN windows USING (n, gram)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals ON doc_id = id
WHERE NOT is_item
