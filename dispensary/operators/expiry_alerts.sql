-- Five earliest products per store expired or expiring by 2025-01-31 (as_of 2025-01-01).
WITH due AS (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY expiry_date, medicine_id) AS rank
  FROM medicines WHERE expiry_date <= DATE '2025-01-31')
SELECT store_id, CAST(rank AS INTEGER) AS rank, medicine_id, medicine_name, batch_number,
       strftime(expiry_date, '%Y-%m-%d') AS expiry_date, stock,
       CASE WHEN expiry_date < DATE '2025-01-01' THEN 'Expired'
            WHEN expiry_date <= DATE '2025-01-16' THEN 'Expiring soon (15d)'
            ELSE 'Expiring in 30d' END AS status
FROM due WHERE rank <= 5
