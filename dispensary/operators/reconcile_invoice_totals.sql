-- Invoices whose stored net total disagrees with their lines at captured prices, or cannot be checked.
WITH lines AS (SELECT DISTINCT * FROM invoice_items WHERE invoice_id IS NOT NULL),
g AS (SELECT invoice_id, count(*) AS n, bool_or(quantity IS NULL OR price_per_unit IS NULL) AS unpriced,
             sum(quantity * price_per_unit) AS gross FROM lines GROUP BY 1),
j AS (SELECT i.invoice_id, i.store_id, i.total_amount, g.n, g.unpriced,
             CAST(greatest(0, g.gross - coalesce(i.discount, 0)) AS DECIMAL(38,2)) AS expected
      FROM invoices i LEFT JOIN g ON g.invoice_id = i.invoice_id),
r AS (SELECT *, CASE WHEN n IS NULL THEN 'no_lines' WHEN unpriced THEN 'unpriced_line'
                     WHEN total_amount IS NULL THEN 'null_total' WHEN total_amount <> expected THEN 'mismatch' END AS reason
      FROM j)
SELECT invoice_id, store_id, reason, total_amount,
       CASE WHEN reason IN ('no_lines', 'unpriced_line') THEN NULL ELSE expected END AS expected
FROM r WHERE reason IS NOT NULL
