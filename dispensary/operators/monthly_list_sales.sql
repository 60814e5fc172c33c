-- List-price sales and profit of the oldest twelve yyyy-MM months.
WITH lines AS (SELECT DISTINCT * FROM invoice_items)
SELECT strftime(l.sale_date, '%Y-%m') AS month,
       CAST(coalesce(sum(l.quantity * m.price), 0) AS DECIMAL(38,2)) AS sales,
       CAST(coalesce(sum(l.quantity * (m.price - m.purchase_price)), 0) AS DECIMAL(38,2)) AS profit
FROM lines l JOIN medicines m ON l.medicine_id = m.medicine_id
GROUP BY 1 ORDER BY 1 ASC NULLS LAST LIMIT 12
