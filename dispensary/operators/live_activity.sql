-- Five newest lines across stores as feed entries.
WITH lines AS (SELECT DISTINCT * FROM invoice_items),
j AS (SELECT l.sale_id, l.quantity, l.sale_date, m.medicine_name, m.price
      FROM lines l JOIN medicines m ON l.medicine_id = m.medicine_id ORDER BY l.sale_id DESC LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY sale_id DESC) AS INTEGER) AS rank, sale_id AS id, 'sale' AS type,
       'Sold ' || CAST(quantity AS VARCHAR) || 'x ' || medicine_name AS message,
       CAST(quantity * price AS DECIMAL(21,2)) AS amount, sale_date AS time
FROM j
