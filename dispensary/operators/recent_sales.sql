-- Ten latest lines per store at today's list price.
WITH lines AS (SELECT DISTINCT * FROM invoice_items),
j AS (SELECT l.store_id, l.sale_id, m.medicine_name, l.quantity, l.sale_date,
             CAST(l.quantity * m.price AS DECIMAL(21,2)) AS total_price
      FROM lines l JOIN medicines m ON l.medicine_id = m.medicine_id),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY sale_date DESC NULLS FIRST, sale_id DESC) AS rank FROM j)
SELECT store_id, CAST(rank AS INTEGER) AS rank, sale_id, medicine_name, quantity, sale_date, total_price
FROM r WHERE rank <= 10
