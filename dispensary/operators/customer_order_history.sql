-- Ten latest invoices per customer with their line counts.
WITH lines AS (SELECT DISTINCT * FROM invoice_items),
n AS (SELECT invoice_id, count(*) AS c FROM lines WHERE invoice_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sale_date DESC NULLS FIRST, invoice_id DESC) AS rank
      FROM invoices WHERE customer_id IS NOT NULL)
SELECT r.customer_id, CAST(r.rank AS INTEGER) AS rank, r.invoice_id, strftime(r.sale_date, '%Y-%m-%d %H:%M') AS sale_time,
       r.total_amount, r.payment_mode, coalesce(n.c, 0) AS item_count
FROM r LEFT JOIN n ON n.invoice_id = r.invoice_id WHERE r.rank <= 10
