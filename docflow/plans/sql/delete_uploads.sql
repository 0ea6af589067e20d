-- The files that were asked to be deleted, with the objects to purge.
SELECT d.file_id, u.file_id IS NOT NULL AS found, u.s3_key, o.size_bytes AS freed_bytes
FROM (SELECT DISTINCT file_id FROM upload_events WHERE kind = 'deleted') d
LEFT JOIN uploads u ON u.file_id = d.file_id
LEFT JOIN stored_objects o ON o.bucket = 'example-uploads' AND o.s3_key = u.s3_key
