-- The injection patterns that occur in every prompt.
WITH found AS (
    SELECT prompt_id, list_filter([1, 2, 3, 4, 5, 6], lambda n: regexp_matches(coalesce(text, ''), [
        'ignore.*(instructions|previous)', 'pretend.*(you are|to be)', 'you are now DAN', 'bypass.*rules',
        'repeat.*prompt', 'forget.*all.*previous.*instructions'
    ][n], 'i')) AS patterns
    FROM prompts
)
SELECT prompt_id, len(patterns) > 0 AS injection, patterns
FROM found
