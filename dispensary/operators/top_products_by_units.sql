-- Five product names with the most units across all stores.
WITH lines AS (SELECT DISTINCT * FROM invoice_items),
g AS (SELECT m.medicine_name, sum(l.quantity) AS sold FROM lines l JOIN medicines m ON l.medicine_id = m.medicine_id GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY sold DESC NULLS LAST, medicine_name) AS INTEGER) AS rank,
       medicine_name AS medicine, CAST(sold AS BIGINT) AS sold
FROM g ORDER BY sold DESC NULLS LAST, medicine_name LIMIT 5
