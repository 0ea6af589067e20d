WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), notices(phrase, label) AS (
    VALUES (['under', 'the', 'mit', 'license'], 'mit'), (['apache', 'license', 'version', '2'], 'apache-2'),
        (['cc', 'by', 'nc'], 'cc-by-nc')
), places AS (
    SELECT doc_id, label,
        unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS place
    FROM texts, notices
    WHERE list_has_all(words, phrase)
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id, len(words)
