-- Every failed upload after its retry, with its new job.
SELECT file_id, 'pending' AS status, NULL::VARCHAR AS error, u.error AS previous_error, completed_time,
       extracted_metadata,
       json_object(
           'fileId', file_id, 'userId', user_id, 'fileType', file_type,
           's3Location', json_object('bucket', 'example-uploads', 'key', s3_key)
       )::VARCHAR AS body
FROM uploads u
WHERE u.status = 'failed'
