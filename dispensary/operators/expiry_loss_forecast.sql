-- Stock that will have expired by the time it would be sold, at the pace of the 90 days before 2025-01-01.
WITH lines AS (SELECT DISTINCT sale_id, medicine_id, quantity FROM invoice_items
               WHERE sale_date >= DATE '2025-01-01' - 90 AND sale_date < DATE '2025-01-01' AND quantity > 0),
pace AS (SELECT medicine_id, CAST(SUM(quantity) AS BIGINT) AS sold FROM lines GROUP BY medicine_id),
forecast AS (SELECT m.*, COALESCE(sold, 0) AS sold,
                    stock - COALESCE(sold, 0) * (expiry_date - DATE '2025-01-01') // 90 AS unsold
             FROM medicines m LEFT JOIN pace USING (medicine_id) WHERE stock > 0 AND expiry_date >= DATE '2025-01-01')
SELECT medicine_id, store_id, expiry_date, stock, sold, unsold, CAST(unsold * purchase_price AS DECIMAL(38,2)) AS loss
FROM forecast WHERE unsold > 0
