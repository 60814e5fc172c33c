-- Five newest invoices whose number or buyer name contains 'walk', ignoring case.
WITH j AS (SELECT i.invoice_id, i.sale_date, i.total_amount, c.customer_name
           FROM invoices i LEFT JOIN customers c ON c.customer_id = i.customer_id
           WHERE lower(CAST(i.invoice_id AS VARCHAR)) LIKE '%walk%' OR lower(c.customer_name) LIKE '%walk%'
           ORDER BY i.sale_date DESC NULLS FIRST, i.invoice_id DESC LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY sale_date DESC NULLS FIRST, invoice_id DESC) AS INTEGER) AS rank,
       invoice_id AS id,
       CASE WHEN customer_name IS NULL OR customer_name = '' THEN 'Walk-in' ELSE customer_name END AS customer,
       total_amount AS amount, strftime(sale_date, '%Y-%m-%d') AS date
FROM j
