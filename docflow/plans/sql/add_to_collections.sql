-- The numbered chunks of the collections whose texts and vectors pair up.
WITH sound AS (
    SELECT collection
    FROM collection_chunks
    GROUP BY collection
    HAVING count(text) = count(*) AND count(embedding) = count(*) AND count(DISTINCT len(embedding)) = 1
)
SELECT chunk_id, collection,
       row_number() OVER (PARTITION BY collection ORDER BY doc_id NULLS LAST, chunk_index NULLS LAST, chunk_id) - 1
           AS doc_index,
       length(text)::INTEGER AS content_length, text, embedding
FROM collection_chunks
JOIN sound USING (collection)
