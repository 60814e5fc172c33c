-- Five lowest-id products whose name, barcode or category contains 'tab', ignoring case.
SELECT CAST(row_number() OVER (ORDER BY medicine_id) AS INTEGER) AS rank, medicine_id AS id,
       medicine_name AS name, category, stock, price
FROM medicines
WHERE lower(medicine_name) LIKE '%tab%' OR lower(barcode) LIKE '%tab%' OR lower(category) LIKE '%tab%'
ORDER BY medicine_id LIMIT 5
