-- Products at or below their minimum, ranked per supplier by stock.
SELECT supplier_id,
       CAST(row_number() OVER (PARTITION BY supplier_id ORDER BY stock, medicine_id) AS INTEGER) AS rank,
       medicine_id, medicine_name, stock, minimum_stock_level AS min_stock, batch_number AS sku
FROM medicines WHERE supplier_id IS NOT NULL AND stock <= coalesce(minimum_stock_level, 10)
