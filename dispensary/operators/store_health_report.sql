-- One row per store combining revenue, profit, stock and expiry risk, pending payments and unread alerts.
WITH lines AS (SELECT DISTINCT * FROM invoice_items),
s AS (SELECT store_id, sum(total_amount) AS v FROM invoices GROUP BY 1),
c AS (SELECT l.store_id, sum(l.quantity * m.purchase_price) AS v FROM lines l JOIN medicines m ON m.medicine_id = l.medicine_id GROUP BY 1),
low AS (SELECT store_id, count(*) FILTER (WHERE stock < coalesce(minimum_stock_level, 10)) AS n FROM medicines GROUP BY 1),
e AS (SELECT store_id,
             sum(purchase_price * stock) FILTER (WHERE expiry_date < DATE '2025-01-01') AS expired_loss,
             sum(purchase_price * stock) FILTER (WHERE expiry_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31') AS critical_risk
      FROM medicines WHERE stock > 0 GROUP BY 1),
p AS (SELECT store_id, sum(coalesce(total_cost, 0)) AS v FROM purchases WHERE payment_status = 'Pending' GROUP BY 1),
u AS (SELECT store_id, count(*) FILTER (WHERE is_read = false) AS n FROM notifications GROUP BY 1)
SELECT st.store_id, st.store_name, st.is_active,
       CAST(coalesce(s.v, 0) AS DECIMAL(38,2)) AS total_sales,
       CAST(coalesce(s.v, 0) - coalesce(c.v, 0) AS DECIMAL(38,2)) AS net_profit,
       coalesce(low.n, 0) AS low_stock_count,
       CAST(coalesce(e.expired_loss, 0) AS DECIMAL(38,2)) AS expired_loss,
       CAST(coalesce(e.critical_risk, 0) AS DECIMAL(38,2)) AS critical_risk,
       CAST(coalesce(p.v, 0) AS DECIMAL(38,2)) AS pending_purchases,
       coalesce(u.n, 0) AS unread
FROM stores st
LEFT JOIN s ON s.store_id = st.store_id LEFT JOIN c ON c.store_id = st.store_id
LEFT JOIN low ON low.store_id = st.store_id LEFT JOIN e ON e.store_id = st.store_id
LEFT JOIN p ON p.store_id = st.store_id LEFT JOIN u ON u.store_id = st.store_id
