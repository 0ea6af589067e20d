-- The fate of each queue message, given three receives.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_at, delivery_id) AS n
    FROM job_deliveries
), summed AS (
    SELECT message_id, count(*) AS n_deliveries, min(received_at) FILTER (acknowledged AND n <= 3) AS done_at,
           min(received_at) FILTER (n = 3) AS third_at, min(body) FILTER (n = 1) AS body
    FROM numbered
    GROUP BY message_id
)
SELECT message_id,
       CASE WHEN done_at IS NOT NULL THEN 'done' WHEN n_deliveries >= 3 THEN 'dead_letter' ELSE 'retry' END AS outcome,
       n_deliveries, coalesce(done_at, third_at) AS decided_at, body
FROM summed
