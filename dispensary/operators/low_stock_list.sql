-- Ten products with the least stock under 20 across stores.
SELECT CAST(row_number() OVER (ORDER BY stock, medicine_id) AS INTEGER) AS rank, medicine_id,
       medicine_name AS medicine, stock
FROM medicines WHERE stock < 20 ORDER BY stock, medicine_id LIMIT 10
