-- Rows given a store: only store-less settings while stores exist, everything store-less otherwise.
WITH e AS (SELECT count(*) = 0 AS empty FROM stores)
SELECT 'admins' AS table_name, CASE WHEN (SELECT empty FROM e) THEN count(*) FILTER (WHERE store_id IS NULL) ELSE 0 END AS rows_assigned FROM admins
UNION ALL SELECT 'suppliers', CASE WHEN (SELECT empty FROM e) THEN count(*) FILTER (WHERE store_id IS NULL) ELSE 0 END FROM suppliers
UNION ALL SELECT 'customers', CASE WHEN (SELECT empty FROM e) THEN count(*) FILTER (WHERE store_id IS NULL) ELSE 0 END FROM customers
UNION ALL SELECT 'medicines', CASE WHEN (SELECT empty FROM e) THEN count(*) FILTER (WHERE store_id IS NULL) ELSE 0 END FROM medicines
UNION ALL SELECT 'invoices', CASE WHEN (SELECT empty FROM e) THEN count(*) FILTER (WHERE store_id IS NULL) ELSE 0 END FROM invoices
UNION ALL SELECT 'invoice_items', CASE WHEN (SELECT empty FROM e) THEN count(*) FILTER (WHERE store_id IS NULL) ELSE 0 END FROM invoice_items
UNION ALL SELECT 'purchases', CASE WHEN (SELECT empty FROM e) THEN count(*) FILTER (WHERE store_id IS NULL) ELSE 0 END FROM purchases
UNION ALL SELECT 'notifications', CASE WHEN (SELECT empty FROM e) THEN count(*) FILTER (WHERE store_id IS NULL) ELSE 0 END FROM notifications
UNION ALL SELECT 'store_settings', count(*) FILTER (WHERE store_id IS NULL) FROM store_settings
