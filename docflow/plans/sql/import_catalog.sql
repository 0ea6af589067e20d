-- Every upload with its owner's name and role.
SELECT uploads.*, username, role
FROM uploads
LEFT JOIN app_users USING (user_id)
