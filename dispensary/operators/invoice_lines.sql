-- Lines of named-customer invoices at the captured price.
WITH lines AS (SELECT DISTINCT * FROM invoice_items),
h AS (SELECT i.invoice_id FROM invoices i JOIN customers c ON c.customer_id = i.customer_id)
SELECT l.invoice_id, l.sale_id, m.medicine_name, l.quantity, l.price_per_unit,
       CAST(l.quantity * l.price_per_unit AS DECIMAL(21,2)) AS total
FROM lines l JOIN medicines m ON m.medicine_id = l.medicine_id
WHERE l.invoice_id IN (SELECT invoice_id FROM h)
