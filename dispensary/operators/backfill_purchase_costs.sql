-- Purchases with never-costed rows costed at today's purchase price.
SELECT p.purchase_id,
       CAST(CASE WHEN p.total_cost = 0 AND m.medicine_id IS NOT NULL
                 THEN p.quantity * coalesce(m.purchase_price, 0) ELSE p.total_cost END AS DECIMAL(21,2)) AS total_cost,
       coalesce(p.total_cost = 0 AND m.medicine_id IS NOT NULL, false) AS backfilled
FROM purchases p LEFT JOIN medicines m ON m.medicine_id = p.medicine_id
