-- Every unread notification marked read; true and NULL flags unchanged.
SELECT id, CASE WHEN is_read = false THEN true ELSE is_read END AS is_read FROM notifications
