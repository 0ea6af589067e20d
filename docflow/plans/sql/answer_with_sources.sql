-- Every question's recorded answer with its sources, confidence and context.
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
), gathered AS (
    SELECT query_id, max(similarity) AS confidence, string_agg(text, E'\n\n' ORDER BY rank) AS context,
           list({
               'source': coalesce(source_file, source, 'unknown'),
               'page': coalesce(page::VARCHAR, 'unknown'),
               'score': similarity,
               'preview': left(text, 300) || '...'
           } ORDER BY rank) AS sources
    FROM hits
    WHERE similarity >= 0.2
    GROUP BY query_id
), first_replies AS (
    SELECT *
    FROM model_replies
    WHERE task = 'answer' AND query_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY reply_id) = 1
)
SELECT query_id, CASE WHEN sources IS NULL THEN 'No relevant context found.' ELSE reply END AS answer,
       coalesce(sources, []) AS sources, coalesce(confidence, 0) AS confidence, coalesce(context, '') AS context
FROM questions
LEFT JOIN gathered USING (query_id)
LEFT JOIN first_replies USING (query_id)
WHERE regexp_matches(question, '[^\t-\r\x{85}\p{Z}]')
