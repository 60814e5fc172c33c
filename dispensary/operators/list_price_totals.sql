-- All-store sales and profit of every line at today's list price and cost.
WITH lines AS (SELECT DISTINCT * FROM invoice_items)
SELECT CAST(coalesce(sum(l.quantity * m.price), 0) AS DECIMAL(38,2)) AS total_sales,
       CAST(coalesce(sum(l.quantity * (m.price - m.purchase_price)), 0) AS DECIMAL(38,2)) AS total_profit
FROM lines l JOIN medicines m ON l.medicine_id = m.medicine_id
