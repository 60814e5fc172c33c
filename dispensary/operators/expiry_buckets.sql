-- In-stock products by expiry bucket relative to 2025-01-01.
WITH p AS (SELECT *, CAST(expiry_date - DATE '2025-01-01' AS INTEGER) AS days_left
           FROM medicines WHERE stock > 0 AND expiry_date IS NOT NULL),
b AS (SELECT *, 'expired' AS bucket FROM p WHERE days_left < 0
      UNION ALL SELECT *, 'critical' FROM p WHERE days_left BETWEEN 0 AND 30
      UNION ALL SELECT *, 'upcoming' FROM p WHERE days_left BETWEEN 30 AND 90)
SELECT store_id, bucket, medicine_id, medicine_name, batch_number, expiry_date, stock, days_left,
       CAST(purchase_price * stock AS DECIMAL(21,2)) AS value
FROM b
