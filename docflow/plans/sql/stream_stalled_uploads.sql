-- The waits of over 70 seconds, once the whole log has arrived.
WITH steps AS (
    SELECT DISTINCT event_id, file_id, kind, event_time
    FROM upload_events
    WHERE kind IN ('queued', 'retried', 'started', 'succeeded', 'failed', 'deleted')
), waits AS (
    SELECT event_id, file_id, kind, event_time + INTERVAL 70 SECOND AS deadline,
           lead(event_time) OVER in_order AS ended_at, lead(kind) OVER in_order AS ended_by
    FROM steps
    WINDOW in_order AS (PARTITION BY file_id ORDER BY event_time, event_id)
)
SELECT *
FROM waits
WHERE kind IN ('queued', 'retried', 'started')
  AND coalesce(ended_at, (SELECT max(event_time) FROM upload_events)) > deadline
