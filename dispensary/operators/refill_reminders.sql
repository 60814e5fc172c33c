-- Customers whose regular medicine is due between 2025-01-01 and 2025-01-07.
WITH d AS (SELECT customer_id, medicine_id, max(sale_date) AS last_date,
                  CAST((max(sale_date) - min(sale_date)) // (count(DISTINCT sale_date) - 1) AS INTEGER) AS cycle_days
           FROM invoice_items WHERE quantity > 0 AND sale_date <= DATE '2025-01-01'
           GROUP BY 1, 2 HAVING count(DISTINCT sale_date) >= 3)
SELECT d.customer_id, d.medicine_id, c.customer_name, c.phone, m.medicine_name, last_date, cycle_days,
       last_date + cycle_days AS due_date
FROM d JOIN customers c ON c.customer_id = d.customer_id JOIN medicines m ON m.medicine_id = d.medicine_id
WHERE last_date + cycle_days >= DATE '2025-01-01' AND last_date + cycle_days < DATE '2025-01-08'
