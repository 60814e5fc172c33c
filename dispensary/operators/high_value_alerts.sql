-- A success alert for every invoice whose net total is at least 2000.
SELECT DISTINCT invoice_id, store_id, 'success' AS type, total_amount AS amount,
       'Invoice ' || CAST(invoice_id AS VARCHAR) || ' came to ₹' || CAST(total_amount AS VARCHAR) AS message
FROM invoices WHERE total_amount >= 2000
