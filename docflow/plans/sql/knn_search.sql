-- The five chunks nearest to the earliest usable question.
WITH q AS (
    SELECT *
    FROM questions
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
    ORDER BY asked_at, query_id
    LIMIT 1
), measured AS (
    SELECT q.query_id, c.chunk_id, c.collection,
           list_sum(list_transform(range(1, 65), lambda i: (q.embedding[i]::DOUBLE - c.embedding[i]::DOUBLE) ** 2))
               AS distance,
           c.text
    FROM collection_chunks c
    JOIN q ON len(c.embedding) = len(q.embedding)
    WHERE c.text IS NOT NULL AND len(list_filter(c.embedding, lambda x: isfinite(x))) = 64
)
SELECT row_number() OVER (ORDER BY distance, chunk_id)::INTEGER AS rank, *
FROM measured
QUALIFY rank <= 5
