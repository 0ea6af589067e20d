-- The five nearest chunks of every question within its collection, by brute force.
WITH pairs AS (
    SELECT q.query_id, q.question, c.chunk_id, c.collection, c.text, c.source, c.source_file, c.page,
           list_sum(list_transform(range(1, 65), lambda i: (q.embedding[i]::DOUBLE - c.embedding[i]::DOUBLE) ** 2))
               AS distance
    FROM questions q
    JOIN collection_chunks c USING (collection)
    WHERE c.text IS NOT NULL
      AND len(q.embedding) = 64 AND len(list_filter(q.embedding, lambda x: isfinite(x))) = 64
      AND len(c.embedding) = 64 AND len(list_filter(c.embedding, lambda x: isfinite(x))) = 64
), hits AS (
    SELECT *, 1 - distance AS similarity,
           row_number() OVER (PARTITION BY query_id ORDER BY distance, chunk_id)::INTEGER AS rank
    FROM pairs
    QUALIFY rank <= 5
)
SELECT query_id, rank, chunk_id, distance
FROM hits
