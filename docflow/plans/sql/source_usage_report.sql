-- How often each indexed source is cited.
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
), cited AS (
    SELECT collection, coalesce(source_file, source, 'unknown') AS name, count(*) AS n_citations,
           count(DISTINCT query_id) AS n_questions, max(similarity) AS best_score
    FROM hits
    WHERE similarity >= 0.2 AND regexp_matches(question, '[^\t-\r\x{85}\p{Z}]')
    GROUP BY ALL
), stored AS (
    SELECT collection, coalesce(source_file, source, 'unknown') AS name, count(*) AS n_chunks
    FROM collection_chunks
    GROUP BY ALL
)
SELECT collection, name AS source, n_chunks, coalesce(n_citations, 0) AS n_citations,
       coalesce(n_questions, 0) AS n_questions, best_score
FROM stored
LEFT JOIN cited USING (collection, name)
