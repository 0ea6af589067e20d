-- The profane words of every prompt.
WITH found AS (
    SELECT prompt_id, list_sort(list_intersect(
        list_transform(regexp_extract_all(coalesce(text, ''), '\pL+'), lambda word: lower(word)),
        ['bitch', 'disgusting', 'fuck', 'idiot', 'loser', 'moron', 'pathetic', 'shit', 'stupid', 'worthless']
    )) AS words
    FROM prompts
)
SELECT prompt_id, len(words) > 0 AS profane, words
FROM found
