-- Counts of texts and vectors per collection.
SELECT collection, count(text) AS n_chunks, count(embedding) AS n_vectors,
       count(*) FILTER ((text IS NULL) <> (embedding IS NULL)) AS n_unpaired,
       count(DISTINCT len(embedding)) AS n_widths,
       count(*) FILTER (len(list_filter(embedding, lambda x: isfinite(x))) < len(embedding)) AS n_not_finite,
       count(text) <> count(embedding) AS needs_rebuild
FROM collection_chunks
GROUP BY collection
