-- Every product with stock status and displayed SKU.
SELECT medicine_id, store_id, medicine_name, category, price, stock, expiry_date,
       CASE WHEN stock = 0 THEN 'out' WHEN stock < 20 THEN 'low' WHEN stock IS NOT NULL THEN 'good' END AS status,
       CASE WHEN barcode IS NULL OR barcode = '' THEN 'No SKU' ELSE barcode END AS sku
FROM medicines
