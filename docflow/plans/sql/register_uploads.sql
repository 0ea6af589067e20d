-- Each file's first request, rejected or registered as pending.
WITH first_requests AS (
    SELECT *
    FROM upload_events
    WHERE kind = 'requested'
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY event_time, event_id) = 1
), judged AS (
    SELECT *,
           CASE
               WHEN user_id IS NULL OR file_name IS NULL OR file_size IS NULL OR file_type IS NULL
                    OR file_id IN (SELECT file_id FROM uploads) THEN 'Invalid request'
               WHEN file_size <= 0 THEN 'Invalid file size'
               WHEN file_type NOT IN (
                   'application/pdf', 'image/jpeg', 'image/png', 'text/csv',
                   'application/vnd.openxmlformats-officedocument.wordprocessingml.document',
                   'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet'
               ) THEN 'Unsupported file type'
           END AS reject_reason,
           'uploads/' || user_id || strftime(make_timestamp(epoch_us(event_time)), '/%Y/%m/%d/') || file_id || '.'
               || CASE WHEN contains(file_name, '.') THEN string_split(file_name, '.')[-1] ELSE 'bin' END AS new_key
    FROM first_requests
)
SELECT file_id, user_id, file_name, file_size, file_type, reject_reason,
       CASE WHEN reject_reason IS NULL THEN 'pending' END AS status,
       CASE WHEN reject_reason IS NULL THEN event_time END AS upload_time,
       CASE WHEN reject_reason IS NULL THEN new_key END AS s3_key
FROM judged
