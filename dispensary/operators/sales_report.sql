-- Units and list-price revenue for every product name ever sold.
WITH lines AS (SELECT DISTINCT * FROM invoice_items)
SELECT m.medicine_name, CAST(sum(l.quantity) AS BIGINT) AS total_sold,
       CAST(sum(l.quantity * m.price) AS DECIMAL(38,2)) AS revenue
FROM lines l JOIN medicines m ON l.medicine_id = m.medicine_id GROUP BY 1
