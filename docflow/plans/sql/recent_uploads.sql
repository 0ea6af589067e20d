-- The newest 50 uploads of every owner.
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY upload_time DESC NULLS LAST, file_id)::INTEGER AS position,
       file_id, file_name, status, upload_time, completed_time, error
FROM uploads
WHERE user_id IS NOT NULL
QUALIFY position <= 50
