WITH bought AS (SELECT medicine_id, SUM(quantity) AS n FROM purchases GROUP BY 1),
     sold AS (SELECT medicine_id, SUM(quantity) AS n
              FROM (SELECT DISTINCT sale_id, medicine_id, quantity FROM invoice_items) GROUP BY 1)
SELECT medicine_id, store_id, stock, purchased, sold, purchased - sold AS expected,
       stock - (purchased - sold) AS gap,
       CASE SIGN(stock - (purchased - sold)) WHEN -1 THEN 'shrinkage' WHEN 1 THEN 'missed_delivery' WHEN 0 THEN 'match' END AS finding
FROM (SELECT m.medicine_id, m.store_id, m.stock, COALESCE(b.n, 0)::BIGINT AS purchased, COALESCE(s.n, 0)::BIGINT AS sold
      FROM medicines m LEFT JOIN bought b USING (medicine_id) LEFT JOIN sold s USING (medicine_id))
