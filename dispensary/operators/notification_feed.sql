-- Ten newest unread notifications.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS INTEGER) AS rank,
       id, message, type, is_read, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS time
FROM notifications WHERE is_read = false ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 10
