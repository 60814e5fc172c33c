-- Expired in-stock products (before 2025-01-01), deleted unless a sale line or purchase names them.
WITH c AS (SELECT medicine_id, store_id FROM medicines WHERE stock > 0 AND expiry_date < DATE '2025-01-01'),
r AS (SELECT medicine_id FROM invoice_items WHERE medicine_id IS NOT NULL
      UNION SELECT medicine_id FROM purchases WHERE medicine_id IS NOT NULL)
SELECT c.medicine_id, c.store_id,
       CASE WHEN c.medicine_id IN (SELECT medicine_id FROM r) THEN 'refused' ELSE 'deleted' END AS outcome
FROM c
