-- Rows read, distinct keys kept and repeats per table.
SELECT 'stores' AS table_name, count(*) AS rows_read, count(DISTINCT store_id) AS rows_kept, count(*) - count(DISTINCT store_id) AS repeats FROM stores
UNION ALL SELECT 'store_settings', count(*), count(DISTINCT id), count(*) - count(DISTINCT id) FROM store_settings
UNION ALL SELECT 'admins', count(*), count(DISTINCT id), count(*) - count(DISTINCT id) FROM admins
UNION ALL SELECT 'suppliers', count(*), count(DISTINCT supplier_id), count(*) - count(DISTINCT supplier_id) FROM suppliers
UNION ALL SELECT 'customers', count(*), count(DISTINCT customer_id), count(*) - count(DISTINCT customer_id) FROM customers
UNION ALL SELECT 'medicines', count(*), count(DISTINCT medicine_id), count(*) - count(DISTINCT medicine_id) FROM medicines
UNION ALL SELECT 'invoices', count(*), count(DISTINCT invoice_id), count(*) - count(DISTINCT invoice_id) FROM invoices
UNION ALL SELECT 'invoice_items', count(*), count(DISTINCT sale_id), count(*) - count(DISTINCT sale_id) FROM invoice_items
UNION ALL SELECT 'purchases', count(*), count(DISTINCT purchase_id), count(*) - count(DISTINCT purchase_id) FROM purchases
UNION ALL SELECT 'notifications', count(*), count(DISTINCT id), count(*) - count(DISTINCT id) FROM notifications
UNION ALL SELECT 'checkout_requests', count(*), count(DISTINCT request_id), count(*) - count(DISTINCT request_id) FROM checkout_requests
UNION ALL SELECT 'medicine_changes', count(*), count(DISTINCT change_id), count(*) - count(DISTINCT change_id) FROM medicine_changes
