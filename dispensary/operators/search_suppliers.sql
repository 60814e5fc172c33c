-- Five lowest-id suppliers whose name or phone contains '555'.
SELECT CAST(row_number() OVER (ORDER BY supplier_id) AS INTEGER) AS rank, supplier_id AS id,
       supplier_name AS name, phone, city
FROM suppliers WHERE lower(supplier_name) LIKE '%555%' OR lower(phone) LIKE '%555%'
ORDER BY supplier_id LIMIT 5
