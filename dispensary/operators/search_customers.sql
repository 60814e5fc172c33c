-- Five lowest-id customers whose name or phone contains '555'.
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS rank, customer_id AS id,
       customer_name AS name, phone, city
FROM customers WHERE lower(customer_name) LIKE '%555%' OR lower(phone) LIKE '%555%'
ORDER BY customer_id LIMIT 5
