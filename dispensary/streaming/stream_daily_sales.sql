-- Net invoice totals and invoice counts per store and calendar day over the whole table.
WITH i AS (SELECT DISTINCT * FROM invoices)
SELECT store_id, CAST(sale_date AS DATE) AS day, CAST(sum(total_amount) AS DECIMAL(38,2)) AS amount,
       count(*) AS invoices
FROM i GROUP BY 1, 2
