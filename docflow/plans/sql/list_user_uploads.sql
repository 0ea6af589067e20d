-- All uploads of every known user, newest first.
SELECT file_id, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY upload_time DESC NULLS LAST, file_id) AS position,
       file_name, status, upload_time, completed_time, error
FROM uploads
WHERE user_id IN (SELECT user_id FROM app_users)
