-- All users, newest first.
SELECT user_id, row_number() OVER (ORDER BY created_at DESC NULLS LAST, user_id) AS position,
       username, role, created_at, updated_at
FROM app_users
