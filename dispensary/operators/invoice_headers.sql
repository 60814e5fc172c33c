-- Invoices with a known buyer.
SELECT i.invoice_id, i.store_id, i.sale_date, i.total_amount, i.discount, c.customer_name, i.payment_mode
FROM invoices i JOIN customers c ON c.customer_id = i.customer_id
