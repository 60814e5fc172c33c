-- Five products per store furthest below their minimum, with supplier name and expiry.
WITH low AS (
  SELECT m.*, coalesce(m.minimum_stock_level, 10) AS min_stock,
         row_number() OVER (PARTITION BY m.store_id ORDER BY m.stock, m.medicine_id) AS rank
  FROM medicines m WHERE m.stock < coalesce(m.minimum_stock_level, 10))
SELECT l.store_id, CAST(l.rank AS INTEGER) AS rank, l.medicine_id, l.medicine_name, l.stock AS current_stock,
       l.min_stock, coalesce(s.supplier_name, 'Unknown') AS supplier, strftime(l.expiry_date, '%Y-%m-%d') AS expiry_date
FROM low l LEFT JOIN suppliers s ON s.supplier_id = l.supplier_id
WHERE l.rank <= 5
