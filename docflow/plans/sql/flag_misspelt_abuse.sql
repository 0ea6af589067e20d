-- The words of every prompt within one edit of a profane one, by comparing all pairs.
-- DuckDB counts edits in bytes, so letters that no term has are first made one byte long.
WITH uses AS (
    SELECT prompt_id, lower(unnest(regexp_extract_all(text, '\pL+'))) AS word FROM prompts
), lexicon AS (
    SELECT unnest(
        ['bitch', 'disgusting', 'fuck', 'idiot', 'loser', 'moron', 'pathetic', 'shit', 'stupid', 'worthless']
    ) AS term
)
SELECT prompt_id, word, term, levenshtein(regexp_replace(word, '[^a-z]', '#', 'g'), term)::INTEGER AS distance,
       count(*)::INTEGER AS n_occurrences
FROM uses, lexicon
WHERE distance <= 1
GROUP BY ALL
