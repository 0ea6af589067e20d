-- Position, length and first word of every document.
SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS position, length(text)::INTEGER AS length,
       nullif(regexp_extract(text, '[^\t-\r\x{85}\p{Z}]+'), '') AS topic
FROM documents
