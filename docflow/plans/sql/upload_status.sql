-- The answer to the status requests for each file.
SELECT p.file_id, u.file_id IS NOT NULL AS found, status,
       CASE
           WHEN u.file_id IS NULL THEN NULL
           WHEN status = 'pending' THEN 'File uploaded. Awaiting processing.'
           WHEN status = 'processing' THEN 'File is being processed.'
           WHEN status = 'completed' THEN 'Processing completed.'
           WHEN status = 'failed' THEN 'Processing failed.'
           ELSE 'Unknown status'
       END AS message,
       coalesce(completed_time, upload_time) AS last_updated, error, extracted_metadata AS metadata,
       CASE WHEN status = 'completed' THEN s3_key END AS download_key
FROM (SELECT DISTINCT file_id FROM upload_events WHERE kind = 'polled') p
LEFT JOIN uploads u ON u.file_id = p.file_id
