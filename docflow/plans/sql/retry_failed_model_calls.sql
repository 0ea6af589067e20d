-- What became of each prompt within three calls, if its recorded results are those of its successive calls.
WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY task, prompt_id ORDER BY reply_id) AS number
    FROM (SELECT DISTINCT task, prompt_id, reply_id, reply, error FROM model_replies)
), used AS (
    SELECT *
    FROM calls
    QUALIFY number <= least(3, min(number) FILTER (reply IS NOT NULL) OVER (PARTITION BY task, prompt_id))
)
SELECT p.prompt_id,
       CASE WHEN count(reply) > 0 THEN 'done' WHEN count(number) = 3 THEN 'dead_letter' ELSE 'pending' END AS outcome,
       count(number)::INTEGER AS n_calls,
       max(reply) AS reply,
       coalesce(list(error ORDER BY number) FILTER (number IS NOT NULL AND reply IS NULL), []) AS errors
FROM prompts AS p
LEFT JOIN used ON used.task = p.app AND used.prompt_id = p.prompt_id
WHERE app IN ('diagnosis', 'review', 'chat') AND regexp_matches(text, '[^\t-\r\x{85}\p{Z}]')
GROUP BY p.prompt_id
