-- Each store's monthly revenue and profit as ordered arrays (as_of 2025-01-01).
WITH lines AS (SELECT DISTINCT * FROM invoice_items),
rev AS (
  SELECT store_id, CAST(date_trunc('month', sale_date) AS DATE) AS month_start, sum(total_amount) AS revenue
  FROM invoices WHERE sale_date >= TIMESTAMP '2024-02-01 00:00:00' GROUP BY 1, 2),
cost AS (
  SELECT l.store_id, CAST(date_trunc('month', l.sale_date) AS DATE) AS month_start, sum(l.quantity * m.purchase_price) AS cogs
  FROM lines l JOIN medicines m ON l.medicine_id = m.medicine_id WHERE l.sale_date >= DATE '2024-02-01' GROUP BY 1, 2),
mon AS (
  SELECT r.store_id, r.month_start, strftime(r.month_start, '%b-%y') AS month,
         CAST(r.revenue AS DECIMAL(38,2)) AS revenue, CAST(r.revenue - coalesce(c.cogs, 0) AS DECIMAL(38,2)) AS profit
  FROM rev r LEFT JOIN cost c ON r.store_id IS NOT DISTINCT FROM c.store_id AND r.month_start = c.month_start)
SELECT s.store_id,
       coalesce(list(mon.month ORDER BY mon.month_start) FILTER (WHERE mon.month_start IS NOT NULL), []) AS labels,
       coalesce(list(mon.revenue ORDER BY mon.month_start) FILTER (WHERE mon.month_start IS NOT NULL), []) AS revenue,
       coalesce(list(mon.profit ORDER BY mon.month_start) FILTER (WHERE mon.month_start IS NOT NULL), []) AS profit
FROM stores s LEFT JOIN mon ON mon.store_id = s.store_id GROUP BY s.store_id
