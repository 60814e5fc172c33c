-- Headline figures per store: net revenue, product count, cost of goods, profit, low stock.
WITH lines AS (SELECT DISTINCT l.* FROM invoice_items l),
j AS (SELECT l.store_id, l.quantity, m.purchase_price FROM lines l JOIN medicines m ON l.medicine_id = m.medicine_id),
keys AS (SELECT store_id FROM invoices UNION SELECT store_id FROM j UNION SELECT store_id FROM medicines),
s AS (SELECT store_id, sum(total_amount) AS v FROM invoices GROUP BY 1),
c AS (SELECT store_id, sum(quantity * purchase_price) AS v FROM j GROUP BY 1),
m AS (SELECT store_id, count(*) AS n, count(*) FILTER (WHERE stock < coalesce(minimum_stock_level, 10)) AS low
      FROM medicines GROUP BY 1)
SELECT k.store_id,
       CAST(coalesce(s.v, 0) AS DECIMAL(38,2)) AS total_sales,
       coalesce(m.n, 0) AS total_medicines,
       CAST(coalesce(c.v, 0) AS DECIMAL(38,2)) AS cogs,
       CAST(coalesce(s.v, 0) - coalesce(c.v, 0) AS DECIMAL(38,2)) AS net_profit,
       coalesce(m.low, 0) AS low_stock_count
FROM keys k
LEFT JOIN s ON s.store_id IS NOT DISTINCT FROM k.store_id
LEFT JOIN c ON c.store_id IS NOT DISTINCT FROM k.store_id
LEFT JOIN m ON m.store_id IS NOT DISTINCT FROM k.store_id
