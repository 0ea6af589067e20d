-- The answer inside each question's first completion.
WITH first_replies AS (
    SELECT *
    FROM model_replies
    WHERE task = 'answer' AND query_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY reply_id) = 1
)
SELECT query_id,
       regexp_replace(
           coalesce(string_split(reply, 'Answer:')[2], reply), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
       ) AS answer,
       coalesce(contains(reply, 'Answer:'), false) AS echoed, error
FROM first_replies
