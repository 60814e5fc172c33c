-- Net invoice totals per store and day since 2024-12-25 00:00 (as_of 2025-01-01 minus 7 days).
SELECT store_id, CAST(sale_date AS DATE) AS day, CAST(sum(total_amount) AS DECIMAL(38,2)) AS amount
FROM invoices WHERE sale_date >= TIMESTAMP '2024-12-25 00:00:00'
GROUP BY 1, 2
