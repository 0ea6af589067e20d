-- Why each upload request is refused, if it is.
SELECT DISTINCT event_id, file_id, user_id, file_name, file_size, file_type,
       CASE
           WHEN user_id IS NULL OR file_name IS NULL OR file_size IS NULL OR file_type IS NULL THEN 'Invalid request'
           WHEN file_size <= 0 THEN 'Invalid file size'
           WHEN file_type NOT IN (
               'application/pdf', 'image/jpeg', 'image/png', 'text/csv',
               'application/vnd.openxmlformats-officedocument.wordprocessingml.document',
               'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet'
           ) THEN 'Unsupported file type'
       END AS reject_reason
FROM upload_events
WHERE kind = 'requested'
