-- Unread notifications per store.
SELECT store_id, count(*) FILTER (WHERE is_read = false) AS unread FROM notifications GROUP BY store_id
